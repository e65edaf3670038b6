"""Prepare a recorded run for publishing: detect data quality faults and fill gaps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    sequence,
    struct,
    when,
)

from roadbeat.catalog import job
from roadbeat.functions.readings import finite_or_null, is_valid_reading
from roadbeat.functions.times import MINUTE, floor_to
from roadbeat.operators.joins import null_safe_join
from roadbeat.operators.partitions import estimate_shuffle_partitions
from roadbeat.operators.positions import filter_on_network
from roadbeat.operators.sequences import (
    slice_index,
    with_previous,
    with_previous_within,
)
from roadbeat.operators.trajectories import get_location_readings
from roadbeat.schemas import TICK_SECONDS
from roadbeat.sources.tables import read_table, read_tables


def find_faults(trajectories: DataFrame, roads: DataFrame) -> DataFrame:
    """Return one row per vehicle, ``t`` and detected fault.

    ``conflict``, ``unknown_link``, ``off_link`` and ``bad_speed`` are detected within one tick.
    ``backwards`` and ``jump`` are detected by comparing with the vehicle's last trusted position.
    """
    road_columns = ("link", "from_node", "to_node", "length", "free_flow_speed")
    readings = null_safe_join(
        filter_on_network(trajectories), roads.select(*road_columns), "link", "left"
    )
    # The per-tick aggregation and the window share one shuffle, with no sort before it.
    readings = readings.withColumn("slice", slice_index("t"))
    readings = readings.repartition(
        estimate_shuffle_partitions(trajectories), "name", "slice"
    )
    payload = struct("dn", "orig", "dest", "link", "x", "s", "v")
    x = finite_or_null("x")
    is_known_link = isnotnull("length")
    bad_speed = (
        isnull("v") | ~is_valid_reading("v") | (col("v") > 2 * col("free_flow_speed"))
    )
    ticks = (
        readings.groupBy("name", "slice", "t")
        .agg(
            (F.min(payload) != F.max(payload)).alias("conflict"),
            bool_or(~is_known_link).alias("unknown_link"),
            (count_if(is_known_link & ((x < 0) | (x > col("length")))) > 0).alias(
                "off_link"
            ),
            bool_or(bad_speed).alias("bad_speed"),
            F.min(struct("link", x.alias("x"), "from_node", "to_node")).alias("place"),
        )
        .withColumn(
            "trusted", ~(col("conflict") | col("unknown_link") | col("off_link"))
        )
    )
    current = col("place")
    previous = col("previous.place")
    same_link = current["link"] == previous["link"]
    fault_conditions = {
        name: col(name)
        for name in ("conflict", "unknown_link", "off_link", "bad_speed")
    }
    fault_conditions["backwards"] = (
        col("trusted") & same_link & (current["x"] < previous["x"])
    )
    fault_conditions["jump"] = (
        col("trusted") & ~same_link & (current["from_node"] != previous["to_node"])
    )
    has_fault = greatest(*fault_conditions.values())
    keys = ["name", "trusted"]
    faulty_ticks = with_previous(
        ticks, keys, "t", ["place"], keep=has_fault, slices=col("slice")
    )
    fault_names = array_compact(
        array(*(when(condition, name) for name, condition in fault_conditions.items()))
    )
    return faulty_ticks.select("name", "t", explode(fault_names).alias("fault"))


def fill_gaps(
    trajectories: DataFrame, max_gap: int = MINUTE, step: int = TICK_SECONDS
) -> DataFrame:
    """Resample vehicle positions to the tick grid, interpolating missing ticks within a link."""
    positions = get_location_readings(trajectories)
    num_partitions = estimate_shuffle_partitions(trajectories)
    readings = with_previous_within(
        positions,
        ["name"],
        "t",
        ["t", "link", "x"],
        reach=max_gap,
        tasks=num_partitions,
    )
    t = col("t")
    previous_t = col("previous.t")
    previous_x = col("previous.x")
    same_link = col("link") == col("previous.link")
    # Each reading generates the ticks after the previous reading, up to and including its own.
    first_tick = floor_to(when(same_link, previous_t).otherwise(t - 1), step) + step
    ticks = when(first_tick <= t, sequence(first_tick, t, lit(step)))
    is_filled = col("tick") != t
    interpolated_x = previous_x + (col("x") - previous_x) * (
        col("tick") - previous_t
    ) / (t - previous_t)
    return readings.withColumn("tick", explode(ticks)).select(
        "name",
        col("tick").alias("t"),
        "link",
        when(is_filled, interpolated_x).otherwise(col("x")).alias("x"),
        is_filled.alias("filled"),
    )


@job
def trajectory_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the readings that are physically impossible or contradict each other."""
    return find_faults(*read_tables(spark, data_dir, "trajectories", "road_links"))


@job
def fill_trajectory_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample trajectories to the five-second grid so that short gaps do not lower counts."""
    return fill_gaps(read_table(spark, data_dir, "trajectories"))
