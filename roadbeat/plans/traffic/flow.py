"""Density, flow, delay and signal queues on links."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    isnotnull,
    lit,
    row_number,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from roadbeat.catalog import job
from roadbeat.functions.readings import STATIONARY_SPEED
from roadbeat.functions.times import MINUTE, floor_to
from roadbeat.operators.joins import null_safe_join
from roadbeat.operators.signals import is_green, signal_plans
from roadbeat.operators.trajectories import get_grid_readings
from roadbeat.schemas import TICK_SECONDS
from roadbeat.sources.tables import read_tables
from roadbeat.workspace import materialize


def compute_flow_cells(trajectories: DataFrame, roads: DataFrame) -> DataFrame:
    """Compute density, flow and mean speed per link and minute, across all lanes.

    Uses Edie's definitions: density and flow are the time spent and the distance travelled in a
    time-space cell, each divided by the area of the cell.
    """
    vehicle_seconds = col("dn").cast("long") * TICK_SECONDS
    cell_area = MINUTE * col("length")
    return (
        get_grid_readings(trajectories, roads, "length")
        .groupBy("link", "length", floor_to(col("t"), MINUTE).alias("minute_start"))
        .agg(
            F.sum(vehicle_seconds).alias("vehicle_seconds"),
            F.sum(vehicle_seconds * col("v")).alias("vehicle_metres"),
        )
        .withColumns(
            {
                "density": col("vehicle_seconds") / cell_area,
                "flow": col("vehicle_metres") / cell_area,
                "mean_speed": try_divide("vehicle_metres", "vehicle_seconds"),
            }
        )
        .drop("length")
    )


def compute_network_flow(trajectories: DataFrame, roads: DataFrame) -> DataFrame:
    """Compute the network's mean vehicle count and production (vehicle-metres/s) per minute.

    When ``production`` falls while ``vehicles`` rises, the network is over capacity. An uneven
    load, measured by ``density_spread`` across the links in use, makes this happen sooner.
    """
    seconds = F.sum("vehicle_seconds")
    metres = F.sum("vehicle_metres")
    return (
        compute_flow_cells(trajectories, roads)
        .groupBy("minute_start")
        .agg(
            count("*").alias("used_links"),
            (seconds / MINUTE).alias("vehicles"),
            (metres / MINUTE).alias("production"),
            try_divide(metres, seconds).alias("mean_speed"),
            stddev_pop("density").alias("density_spread"),
        )
    )


def rank_links_by_delay(
    trajectories: DataFrame, roads: DataFrame, places: int
) -> DataFrame:
    """Return the top links by vehicle-seconds lost versus free flow, with their share of the total."""
    delay_ratio = greatest(1 - col("v") / col("free_flow_speed"), lit(0.0))
    delay_seconds = col("dn").cast("long") * TICK_SECONDS * delay_ratio
    readings = get_grid_readings(trajectories, roads, "free_flow_speed")
    per_link = readings.groupBy("link").agg(
        F.sum(delay_seconds).alias("delay_seconds"),
        count_distinct("name").alias("vehicles"),
    )
    # Materialize so the total and the ranking share a single scan of the readings.
    delays = materialize(per_link, "link-delays")
    total_delay = delays.agg(F.sum("delay_seconds")).scalar()
    sort_order = [desc("delay_seconds"), "link"]
    # This unpartitioned window only processes the links left after the limit.
    rank_window = Window.orderBy(*sort_order)
    return (
        delays.filter(col("delay_seconds") > 0)
        .orderBy(*sort_order)
        .limit(places)
        .withColumn("share", try_divide("delay_seconds", total_delay))
        .select(
            row_number().over(rank_window).alias("place"),
            "link",
            "delay_seconds",
            "vehicles",
            "share",
            F.sum("share").over(rank_window).alias("cumulative_share"),
        )
    )


def compute_signal_queues(
    trajectories: DataFrame, roads: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Compute the maximum queue length and stopped vehicle counts per signalled link and cycle.

    Vehicles stopped during green indicate that the queue does not clear.
    """
    is_stopped = (col("v") >= 0) & (col("v") < STATIONARY_SPEED)
    observations = (
        null_safe_join(
            trajectories,
            materialize(signal_plans(roads, nodes), "signal-plans"),
            "link",
        )
        .select(
            "link",
            floor_to(col("t"), col("cycle")).alias("cycle_start"),
            "t",
            is_green(col("t")).alias("green"),
            when(is_stopped, col("name")).alias("queued"),
        )
        .distinct()
    )
    # Grouping sets aggregate by tick and by queued vehicle in a single shuffle.
    cycle_keys = ["link", "cycle_start"]
    grouped = (
        observations.withColumn("in_queue", isnotnull("queued"))
        .groupingSets(
            [[*cycle_keys, "t"], [*cycle_keys, "queued"]], *cycle_keys, "t", "queued"
        )
        .agg(count_if("in_queue").alias("queue"), bool_or("green").alias("on_green"))
    )
    longest_queue = F.min(
        when(isnotnull("t"), struct((-col("queue")).alias("shortness"), "t"))
    )
    return grouped.groupBy(*cycle_keys).agg(
        (-longest_queue["shortness"]).alias("max_queue"),
        longest_queue["t"].alias("max_queue_t"),
        count("queued").alias("stopped_names"),
        count_if(isnotnull("queued") & col("on_green")).alias("stopped_on_green"),
    )


@job
def flow_density_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the points of each link's fundamental diagram, one per minute."""
    return compute_flow_cells(
        *read_tables(spark, data_dir, "trajectories", "road_links")
    )


@job
def network_flow_diagram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the macroscopic fundamental diagram to show when the network is over capacity."""
    return compute_network_flow(
        *read_tables(spark, data_dir, "trajectories", "road_links")
    )


@job
def link_delay_ranking(
    spark: SparkSession, data_dir: str, places: int = 100
) -> DataFrame:
    """Rank links by total vehicle delay to help prioritize improvements."""
    return rank_links_by_delay(
        *read_tables(spark, data_dir, "trajectories", "road_links"), places
    )


@job
def signal_queue_by_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the queue at every signal in every cycle."""
    return compute_signal_queues(
        *read_tables(spark, data_dir, "trajectories", "road_links", "road_nodes")
    )
