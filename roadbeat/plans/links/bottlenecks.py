"""Distinguish active bottlenecks from links congested by downstream spillback."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, when

from roadbeat.catalog import job
from roadbeat.functions.readings import is_congested
from roadbeat.operators.joins import null_safe_join
from roadbeat.operators.link_stats import aggregate_road_minutes
from roadbeat.schemas import TICK_SECONDS
from roadbeat.sources.tables import read_tables
from roadbeat.workspace import materialize


def find_bottlenecks(stats: DataFrame, roads: DataFrame) -> DataFrame:
    """Count the minutes each link is an active bottleneck and sum the delay in those minutes.

    A link is an active bottleneck when it is congested and none of its downstream links are,
    ignoring the reverse link. Outgoing links are pre-aggregated per junction to avoid a pairwise
    join between links.
    """
    minute_stats = aggregate_road_minutes(
        stats, roads, "from_node", "to_node", "free_flow_speed"
    )
    congested = materialize(minute_stats.filter(is_congested("speed")), "congested")
    congested_exits = (
        congested.groupBy("minute_start", "from_node")
        .agg(F.min("to_node").alias("first_exit"), F.max("to_node").alias("last_exit"))
        .withColumnRenamed("from_node", "to_node")
    )
    only_reverse_congested = (col("first_exit") == col("from_node")) & (
        col("last_exit") == col("from_node")
    )
    is_bottleneck = isnull("first_exit") | only_reverse_congested
    delay_seconds = (
        col("vcount") * TICK_SECONDS * (1 - col("speed") / col("free_flow_speed"))
    )
    return (
        null_safe_join(congested, congested_exits, ["minute_start", "to_node"], "left")
        .groupBy("link")
        .agg(
            count("*").alias("congested_minutes"),
            count_if(is_bottleneck).alias("head_minutes"),
            F.sum(when(is_bottleneck, delay_seconds)).alias("lost_seconds"),
        )
        .filter(col("head_minutes") > 0)
    )


@job
def active_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the links where congestion originates and added capacity would reduce delay."""
    return find_bottlenecks(*read_tables(spark, data_dir, "link_stats", "road_links"))
