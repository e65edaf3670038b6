"""Detour analysis: driven distances compared with shortest-path distances."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if

from roadbeat.catalog import job
from roadbeat.operators.joins import null_safe_join
from roadbeat.operators.trajectories import link_entries, get_link_readings, join_roads
from roadbeat.plans.network.routing import find_shortest_road_paths
from roadbeat.plans.trips.visits import find_finished_trips
from roadbeat.sources.tables import read_tables
from roadbeat.workspace import materialize

# Route lengths that differ by less than this are considered equal.
_TOLERANCE_METRES = 0.001


def compute_driven_distances(trajectories: DataFrame, roads: DataFrame) -> DataFrame:
    """Compute the distance in ``metres`` of each finished trip with no gaps in its link sequence."""
    entries = link_entries(get_link_readings(trajectories, roads))
    entries = materialize(
        entries.withColumn("previous", col("previous.link")), "link-entries"
    )
    end_nodes = roads.select("link", "to_node").toDF("previous", "left_at")
    gap_free_trips = (
        null_safe_join(
            join_roads(entries, roads, "from_node", "length"),
            end_nodes,
            "previous",
            "left",
        )
        .groupBy("name")
        .agg(
            F.sum("length").alias("metres"),
            count_if(col("left_at") != col("from_node")).alias("holes"),
        )
        .filter(col("holes") == 0)
    )
    return find_finished_trips(trajectories, entries, roads).join(
        gap_free_trips.drop("holes"), "name"
    )


def summarize_detours(trajectories: DataFrame, roads: DataFrame) -> DataFrame:
    """Compare driven distances with the shortest route for each origin-destination pair."""
    trips = materialize(compute_driven_distances(trajectories, roads), "driven")
    shortest = find_shortest_road_paths(trips, roads, "orig", "dest")
    shortest = shortest.select(
        "orig", "dest", col("path_length").alias("shortest_metres")
    )
    extra_metres = col("metres") - col("shortest_metres")
    return (
        null_safe_join(trips, shortest, ["orig", "dest"])
        .groupBy("orig", "dest", "shortest_metres")
        .agg(
            count("*").alias("trips"),
            count_if(extra_metres >= _TOLERANCE_METRES).alias("detour_trips"),
            avg(extra_metres).alias("mean_extra_metres"),
            F.max(extra_metres).alias("max_extra_metres"),
        )
    )


@job
def trip_detours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report deviations from the shortest routes that demand assignment assumes."""
    return summarize_detours(
        *read_tables(spark, data_dir, "trajectories", "road_links")
    )
