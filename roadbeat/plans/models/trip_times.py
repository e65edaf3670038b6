"""Predict trip duration at departure time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    least,
    lit,
    struct,
    when,
)

from roadbeat.catalog import job
from roadbeat.operators.graphs import find_shortest_paths
from roadbeat.operators.joins import null_safe_join
from roadbeat.operators.signals import signal_plans
from roadbeat.operators.trajectories import join_roads
from roadbeat.plans.models.fitting import fit_linear_regression
from roadbeat.sources.tables import read_tables
from roadbeat.workspace import materialize

# Trip count at which an origin-destination (OD) pair's mean residual gets a weight of 0.5.
_SHRINKAGE_PRIOR_TRIPS = 3

# Residuals are clipped to this fraction of the baseline to limit the effect of incident delays.
_MAX_CORRECTION = 0.5


def extract_road_trips(trajectories: DataFrame, roads: DataFrame) -> DataFrame:
    """Return each trip's first and last time on the road, and its duration if it completed."""
    has_arrived = F.max(struct("t", (col("to_node") == col("dest")).alias("arrived")))[
        "arrived"
    ]
    return (
        join_roads(trajectories.filter(isnotnull("dest")), roads, "to_node")
        .groupBy("name", "orig", "dest")
        .agg(
            F.min("t").alias("depart_t"),
            F.max("t").alias("last_t"),
            when(has_arrived, F.max("t") - F.min("t")).alias("actual_seconds"),
        )
    )


def _estimate_free_flow_seconds(
    od_pairs: DataFrame, roads: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Return each OD pair's shortest free-flow travel time, including the mean signal delay."""
    red_seconds = col("cycle") - (col("green_end") - col("green_start"))
    signal_delay = coalesce(red_seconds * red_seconds / (2 * col("cycle")), lit(0.0))
    edges = roads.join(signal_plans(roads, nodes), "link", "left").select(
        col("from_node").alias("tail"),
        col("to_node").alias("head"),
        (col("length") / col("free_flow_speed") + signal_delay).alias("cost"),
    )
    endpoints = od_pairs.select("orig", "dest").toDF("source", "target")
    routes = find_shortest_paths(edges, endpoints)
    return routes.select("source", "target", "cost").toDF("orig", "dest", "unhindered")


def predict_durations(
    trajectories: DataFrame, roads: DataFrame, nodes: DataFrame, cutoff: int
) -> DataFrame:
    """Predict the duration of each trip that departs at or after ``cutoff``.

    The baseline is a linear regression of actual duration on free-flow time, trained on trips
    completed before the cutoff, so it also covers unseen OD pairs. Pairs seen in training are
    corrected by their mean residual, with less shrinkage as their trip count grows. Pairs without
    a route use the mean duration as their baseline.
    """
    trips = materialize(extract_road_trips(trajectories, roads), "trips")
    trips = null_safe_join(
        trips,
        _estimate_free_flow_seconds(trips, roads, nodes),
        ["orig", "dest"],
        "left",
    )
    training = trips.filter(isnotnull("actual_seconds") & (col("last_t") < cutoff))

    free_flow_seconds = col("unhindered")
    actual_seconds = col("actual_seconds")
    prediction = fit_linear_regression(
        training.filter(free_flow_seconds.isNotNull()),
        {"unhindered": free_flow_seconds},
        actual_seconds,
    )
    mean_duration = training.agg(avg(actual_seconds)).first()[0] or 0.0
    baseline = greatest(
        coalesce(
            free_flow_seconds if prediction is None else prediction, lit(mean_duration)
        ),
        lit(0.0),
    )

    max_residual = _MAX_CORRECTION * baseline
    clipped_residual = greatest(
        -max_residual, least(max_residual, actual_seconds - baseline)
    )
    corrections = training.groupBy("orig", "dest").agg(
        (F.sum(clipped_residual) / (count("*") + _SHRINKAGE_PRIOR_TRIPS)).alias(
            "correction"
        )
    )
    test = trips.filter(col("depart_t") >= cutoff)
    return null_safe_join(test, corrections, ["orig", "dest"], "left").select(
        "name",
        "orig",
        "dest",
        "depart_t",
        "actual_seconds",
        (baseline + coalesce("correction", lit(0.0))).alias("predicted_seconds"),
    )


@job
def predict_trip_time(
    spark: SparkSession, data_dir: str, cutoff: int = 1800
) -> DataFrame:
    """Train on trips before the cutoff (mid-run by default) and predict later trip durations."""
    tables = read_tables(spark, data_dir, "trajectories", "road_links", "road_nodes")
    return predict_durations(*tables, cutoff)
