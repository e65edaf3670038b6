"""Trip-level metrics: durations, origin-destination flows and planned versus actual demand."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    try_divide,
    when,
)

from roadbeat.catalog import job
from roadbeat.functions.readings import has_departed, valid_reading_or_null
from roadbeat.functions.times import floor_to
from roadbeat.operators.demand import filter_valid_demands
from roadbeat.operators.joins import null_safe_join
from roadbeat.operators.positions import filter_on_network
from roadbeat.schemas import RUN_SECONDS, TRAJECTORY_COLUMNS, WAITING_LINK
from roadbeat.sources.tables import read_table, read_tables

SLOT_SECONDS = 300


def summarize_vehicles(trajectories: DataFrame, roads: DataFrame) -> DataFrame:
    """Compute each vehicle's wait time, travel time, road links used and mean speed."""
    per_link = (
        trajectories.select(*TRAJECTORY_COLUMNS)
        .distinct()
        .groupBy("name", "link")
        .agg(
            F.min("orig").alias("orig"),
            F.min("dest").alias("dest"),
            F.min("t").alias("first"),
            F.max("t").alias("last"),
            F.sum(valid_reading_or_null("v")).alias("speed_sum"),
            count(valid_reading_or_null("v")).alias("speed_n"),
        )
    )
    first, last, speed_sum, speed_n = (
        when(has_departed(), col(name))
        for name in ("first", "last", "speed_sum", "speed_n")
    )
    return (
        null_safe_join(per_link, roads.select("link", "length"), "link", "left")
        .groupBy("name")
        .agg(
            F.min("orig").alias("orig"),
            F.min("dest").alias("dest"),
            F.min("first").alias("first_t"),
            F.min(first).alias("depart_t"),
            (F.min(first) - F.min("first")).alias("wait_seconds"),
            (F.max(last) - F.min(first)).alias("travel_seconds"),
            count("length").alias("links_used"),
            coalesce(F.sum("length"), lit(0.0)).alias("route_length"),
            try_divide(F.sum(speed_sum), F.sum(speed_n)).alias("mean_speed"),
        )
    )


def summarize_departures(trajectories: DataFrame) -> DataFrame:
    """Aggregate trip counts, vehicle counts and durations by origin, destination and time slot."""
    return (
        filter_on_network(trajectories)
        .groupBy("name", "orig", "dest")
        .agg(
            floor_to(F.min("t"), SLOT_SECONDS).alias("slot_start"),
            (F.max("t") - F.min("t")).alias("seconds"),
            F.max("dn").alias("dn"),
        )
        .groupBy("orig", "dest", "slot_start")
        .agg(
            count("*").alias("trips"),
            F.sum("dn").alias("vehicles"),
            avg("seconds").alias("mean_seconds"),
            F.max("seconds").alias("max_seconds"),
        )
    )


def compute_entry_queues(trajectories: DataFrame) -> DataFrame:
    """Compute the queue length and longest elapsed wait per origin and ``t``."""
    waiting = (
        trajectories.filter(col("link") == WAITING_LINK)
        .groupBy("orig", "name", "t")
        .agg(F.max("dn").alias("dn"))
    )
    arrivals = waiting.groupBy("orig", "name").agg(F.min("t").alias("since"))
    return (
        null_safe_join(waiting, arrivals, ["orig", "name"])
        .groupBy("orig", "t")
        .agg(
            count("*").alias("waiting_names"),
            F.sum("dn").alias("waiting_vehicles"),
            F.max(col("t") - col("since")).alias("longest_wait"),
        )
    )


def compare_plan_to_departures(
    demands: DataFrame, trajectories: DataFrame, duration: int = RUN_SECONDS
) -> DataFrame:
    """Compare planned and departed vehicles per origin, destination and time slot of the run."""
    start = col("start_t")
    end = col("end_t")
    slot_start = col("slot_start")
    slots = sequence(floor_to(start, SLOT_SECONDS), end - 1, lit(SLOT_SECONDS))
    overlap = least(end, slot_start + SLOT_SECONDS) - greatest(start, slot_start)
    planned = (
        filter_valid_demands(demands)
        .withColumn("start_t", greatest(start, lit(0)))
        .withColumn("end_t", least(end, lit(duration)))
        .filter(start < end)
        .withColumn("slot_start", explode(slots))
        .select(
            "orig", "dest", "slot_start", (col("demand") * overlap).alias("planned")
        )
    )
    departed = (
        summarize_departures(trajectories.filter(isnotnull("dest")))
        .filter((slot_start >= 0) & (slot_start < duration))
        .select("orig", "dest", "slot_start", col("vehicles").alias("departed"))
    )
    return (
        planned.unionByName(departed, allowMissingColumns=True)
        .groupBy("orig", "dest", "slot_start")
        .agg(
            *(
                coalesce(F.sum(name), lit(0)).alias(name)
                for name in ("planned", "departed")
            )
        )
        .withColumn("served_ratio", try_divide("departed", "planned"))
    )


@job
def trip_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each vehicle's trip in one row."""
    return summarize_vehicles(
        *read_tables(spark, data_dir, "trajectories", "road_links")
    )


@job
def od_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip counts and durations by origin, destination and five-minute departure slot."""
    return summarize_departures(read_table(spark, data_dir, "trajectories"))


@job
def origin_queues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track queues of vehicles waiting to enter the network, which link statistics exclude."""
    return compute_entry_queues(read_table(spark, data_dir, "trajectories"))


@job
def demand_vs_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare planned demand with actual departures over time."""
    return compare_plan_to_departures(
        *read_tables(spark, data_dir, "trip_demands", "trajectories")
    )
