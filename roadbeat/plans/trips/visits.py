"""Link traversal metrics: visits, travel times, routes and turns.

A visit is a run of consecutive readings of one vehicle on one road link, regardless of the time
gaps between them.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    desc,
    max_by,
    min_by,
    sort_array,
    struct,
)

from roadbeat.catalog import job
from roadbeat.functions.readings import weighted_mean
from roadbeat.operators.joins import null_safe_join
from roadbeat.operators.quantiles import compute_histogram, compute_percentiles
from roadbeat.operators.sequences import find_numbered_runs, slice_index, with_following
from roadbeat.operators.trajectories import (
    link_entries,
    get_link_readings,
    moves,
    join_roads,
    with_junction,
)
from roadbeat.sources.tables import read_tables
from roadbeat.workspace import materialize

ROUTE_SEPARATOR = ">"


def find_numbered_visits(trajectories: DataFrame, roads: DataFrame) -> DataFrame:
    """Number each vehicle's visits in order, measuring travel time to the next visit's start."""
    return find_numbered_runs(
        get_link_readings(trajectories, roads), "name", "t", "link"
    ).select(
        "name",
        col("number").cast("int").alias("visit_no"),
        "link",
        col("first").alias("enter_t"),
        col("last").alias("last_t"),
        "readings",
        col("following.link").alias("next_link"),
        col("following.first").alias("exit_t"),
        (col("following.first") - col("first")).alias("travel_seconds"),
    )


def summarize_travel_times(trajectories: DataFrame, roads: DataFrame) -> DataFrame:
    """Compute the mean, median and 95th percentile travel time per link.

    A visit only counts if the vehicle is next seen on an adjacent link; otherwise its time would
    include unobserved links. ``planning_index`` is the 95th percentile divided by free-flow time.
    """
    entries = link_entries(get_link_readings(trajectories, roads)).drop("previous")
    timed_visits = with_following(entries, ["name"], "t", ["link", "t"]).select(
        col("link").alias("from_link"),
        col("following.link").alias("to_link"),
        (col("following.t") - col("t")).alias("seconds"),
    )
    complete_visits = with_junction(timed_visits, roads).filter("left_at = joined_at")
    histogram = compute_histogram(
        complete_visits.withColumnRenamed("from_link", "link"), ["link"], "seconds"
    )
    means = histogram.groupBy("link").agg(
        weighted_mean(col("seconds"), "weight").alias("mean")
    )
    free_flow_seconds = col("length") / col("free_flow_speed")
    percentiles = compute_percentiles(
        histogram, ["link"], "seconds", {"p50_seconds": 50, "p95_seconds": 95}
    )
    return join_roads(
        percentiles.join(means, "link"), roads, "length", "free_flow_speed"
    ).select(
        "link",
        col("total").alias("traversals"),
        col("mean").alias("mean_seconds"),
        "p50_seconds",
        "p95_seconds",
        (col("p95_seconds") / free_flow_seconds).alias("planning_index"),
    )


def compute_route_shares(trajectories: DataFrame, roads: DataFrame) -> DataFrame:
    """Compute each route's share of finished trips and its rank per origin-destination pair."""
    entries = link_entries(get_link_readings(trajectories, roads)).select(
        "name", "t", "link"
    )
    entries = materialize(entries, "link-entries")
    # Filter out unfinished trips first to avoid building route strings that would be discarded.
    finished_trips = find_finished_trips(trajectories, entries, roads)
    routes = (
        null_safe_join(entries, finished_trips, "name")
        .groupBy("name", "orig", "dest", slice_index("t").alias("slice"))
        .agg(_concat_in_order("t", "link").alias("stretch"))
        .groupBy("name", "orig", "dest")
        .agg(_concat_in_order("slice", "stretch").alias("route"))
        .groupBy("orig", "dest", "route")
        .agg(count("*").alias("trips"))
    )
    # Routes with the same trip count share a rank, so only the distinct counts are ranked.
    od_window = Window.partitionBy("orig", "dest")
    higher_ranked_count = F.sum("count").over(od_window.orderBy(desc("trips"))) - col(
        "count"
    )
    ranks = (
        routes.groupBy("orig", "dest", "trips")
        .count()
        .select(
            "orig",
            "dest",
            "trips",
            (col("trips") / F.sum(col("trips") * col("count")).over(od_window)).alias(
                "share"
            ),
            (higher_ranked_count + 1).cast("int").alias("place"),
        )
    )
    return null_safe_join(routes, ranks, ["orig", "dest", "trips"])


def find_finished_trips(
    trajectories: DataFrame, entries: DataFrame, roads: DataFrame
) -> DataFrame:
    """Find vehicles whose observed route starts at their origin and ends at their destination."""
    declared_endpoints = trajectories.groupBy("name").agg(
        F.min("orig").alias("orig"), F.min("dest").alias("dest")
    )
    observed_endpoints = (
        join_roads(entries, roads, "from_node", "to_node")
        .groupBy("name")
        .agg(
            min_by("from_node", "t").alias("orig"), max_by("to_node", "t").alias("dest")
        )
    )
    return observed_endpoints.join(declared_endpoints, ["name", "orig", "dest"])


def _concat_in_order(order_column: str, value_column: str) -> Column:
    return array_join(
        sort_array(collect_list(struct(order_column, value_column)))[value_column],
        ROUTE_SEPARATOR,
    )


def count_turning_movements(trajectories: DataFrame, roads: DataFrame) -> DataFrame:
    """Count the turns from each link into each adjacent link."""
    platoon_sizes = trajectories.groupBy("name").agg(F.max("dn").alias("dn"))
    movement_counts = (
        null_safe_join(moves(trajectories, roads), platoon_sizes, "name")
        .groupBy("from_link", "to_link")
        .agg(count("*").alias("turns"), F.sum("dn").alias("vehicles"))
    )
    # Each window partition holds one row per outgoing link of the junction.
    total_turns = F.sum("turns").over(Window.partitionBy("from_link"))
    return (
        with_junction(movement_counts, roads)
        .filter("left_at = joined_at")
        .select(
            "from_link",
            "to_link",
            col("left_at").alias("node"),
            "turns",
            "vehicles",
            (col("turns") / total_turns).alias("share"),
        )
    )


@job
def link_traversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each vehicle's readings into link visits with entry and exit times."""
    return find_numbered_visits(
        *read_tables(spark, data_dir, "trajectories", "road_links")
    )


@job
def link_travel_time_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the typical and 95th percentile travel times for each link."""
    return summarize_travel_times(
        *read_tables(spark, data_dir, "trajectories", "road_links")
    )


@job
def route_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of trips across routes for each origin-destination pair."""
    return compute_route_shares(
        *read_tables(spark, data_dir, "trajectories", "road_links")
    )


@job
def turn_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the turning movements at each junction, for use in signal timing."""
    return count_turning_movements(
        *read_tables(spark, data_dir, "trajectories", "road_links")
    )
