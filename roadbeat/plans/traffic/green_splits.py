"""Allocation of a junction's green time across its signal groups by traffic volume."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    least,
    lit,
    try_divide,
)

from roadbeat.catalog import job
from roadbeat.operators.signals import signal_plans
from roadbeat.plans.trips.visits import count_turning_movements
from roadbeat.sources.tables import read_tables


def recommend_green_splits(
    trajectories: DataFrame, roads: DataFrame, nodes: DataFrame, min_green: int
) -> DataFrame:
    """Return current and recommended green times per signal group, for junctions with traffic.

    Uses Webster's method: a group's green time is proportional to the vehicles per lane on its
    busiest link. Each group gets at least ``min_green`` seconds if the junction's total allows it.
    Total green time is preserved, so the cycle length is unchanged.
    """
    link_volumes = (
        count_turning_movements(trajectories, roads)
        .groupBy(col("from_link").alias("link"))
        .agg(F.sum("vehicles").alias("vehicles"))
    )
    lane_volume = coalesce("vehicles", lit(0)) / coalesce("number_of_lanes", lit(1))
    signal_groups = (
        roads.join(signal_plans(roads, nodes), "link")
        .join(link_volumes, "link", "left")
        .groupBy(
            col("to_node").alias("node"),
            "signal_group",
            (col("green_end") - col("green_start")).alias("green_seconds"),
        )
        .agg(F.max(lane_volume).alias("vehicles_per_lane"))
    )
    # Each window partition holds one row per signal group of a junction.
    junction_window = Window.partitionBy("node")
    total_green = F.sum("green_seconds").over(junction_window)
    group_count = count("*").over(junction_window)
    base_green = least(lit(min_green), total_green / group_count)
    share = try_divide(
        "vehicles_per_lane", F.sum("vehicles_per_lane").over(junction_window)
    )
    recommended_green = base_green + (total_green - base_green * group_count) * share
    return signal_groups.withColumn("advised_seconds", recommended_green).filter(
        isnotnull("advised_seconds")
    )


@job
def advise_green_splits(
    spark: SparkSession, data_dir: str, min_green: int = 7
) -> DataFrame:
    """Recommend green splits for each junction based on observed traffic volumes."""
    tables = read_tables(spark, data_dir, "trajectories", "road_links", "road_nodes")
    return recommend_green_splits(*tables, min_green)
