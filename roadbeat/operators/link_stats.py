"""Compute link statistics from positions and merge stored statistics.

The statistics store is append-only, so a (time, link) key can have several rows. Most analyses
start by merging them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, isnotnull, try_divide, when

from roadbeat.functions.readings import (
    finite_or_null,
    is_valid_reading,
    sum_non_null_weights,
    weighted_mean,
)
from roadbeat.functions.times import MINUTE, period_start
from roadbeat.operators.columns import filter_valid_event_time
from roadbeat.operators.trajectories import join_roads


def compute_link_statistics(
    positions: DataFrame, *extra_keys: Column | str
) -> DataFrame:
    """Compute the position count and mean speed per time string and link.

    ``speed_sum`` and ``speed_n`` allow partial aggregates to be merged exactly; weighting by
    ``vcount`` would be inaccurate when some speeds are null.
    """
    return positions.groupBy(*extra_keys, "time", "link").agg(
        F.count("*").alias("vcount"),
        avg("speed").alias("vspeed"),
        F.sum("speed").alias("speed_sum"),
        F.count("speed").alias("speed_n"),
    )


def fold_statistics(stats: DataFrame) -> DataFrame:
    """Compact ingested statistics to one row per time string and link, keeping the same columns."""
    return stats.groupBy("time", "link", "event_time", "event_date").agg(
        *(F.sum(name).alias(name) for name in ("vcount", "speed_sum", "speed_n")),
        try_divide(F.sum("speed_sum"), F.sum("speed_n")).alias("vspeed"),
        F.max("stored_at").alias("stored_at"),
    )[stats.columns]


def merge_statistics(stats: DataFrame, *keys: str) -> DataFrame:
    """Merge partial aggregates from micro-batches into one ``vcount`` and ``vspeed`` per key.

    The mean is exact for rows with speed sums. For other rows, finite means are weighted by count.
    """
    if {"speed_sum", "speed_n"} <= set(stats.columns):
        has_sums = isnotnull("speed_n")
        mean = finite_or_null("vspeed")
        total = when(has_sums, col("speed_sum")).otherwise(mean * col("vcount"))
        count = when(has_sums, col("speed_n")).when(mean.isNotNull(), col("vcount"))
        speed = try_divide(F.sum(total), F.sum(count))
    else:
        speed = weighted_mean(finite_or_null("vspeed"), "vcount")
    return stats.groupBy(*keys).agg(
        F.sum("vcount").alias("vcount"), speed.alias("vspeed")
    )


def partial_total_exprs(speed: Column) -> list[Column]:
    """Return partial aggregate expressions over stored rows, whose results can be merged later.

    They produce ``vcount``, plus ``speed_sum`` and ``speed_weight`` over non-null ``speed`` values.
    """
    return [
        F.sum("vcount").alias("vcount"),
        F.sum(speed * col("vcount")).alias("speed_sum"),
        sum_non_null_weights(speed, "vcount").alias("speed_weight"),
    ]


def merge_total_exprs() -> list[Column]:
    """Return aggregate expressions that merge the totals from :func:`partial_total_exprs`."""
    return [F.sum(name).alias(name) for name in ("vcount", "speed_sum", "speed_weight")]


def mean_speed() -> Column:
    """Return the mean speed from aggregated totals, or null if no input row had a speed."""
    return try_divide("speed_sum", "speed_weight")


def aggregate_by_link_and_time(stats: DataFrame, speed: Column) -> DataFrame:
    """Aggregate totals per link and valid event time."""
    valid_stats = filter_valid_event_time(stats.filter(isnotnull("link")))
    return valid_stats.groupBy("link", "event_time").agg(*partial_total_exprs(speed))


def get_road_observations(
    stats: DataFrame, roads: DataFrame, *road_columns: str
) -> DataFrame:
    """Return ``vcount`` and ``speed`` per road link and event time, over rows with valid speeds."""
    totals = aggregate_by_link_and_time(
        stats.filter(is_valid_reading("vspeed")), col("vspeed")
    )
    return join_roads(totals.withColumn("speed", mean_speed()), roads, *road_columns)


def aggregate_road_minutes(
    stats: DataFrame,
    roads: DataFrame,
    *road_columns: str,
    extras: tuple[Column, ...] = ()
) -> DataFrame:
    """Return ``vcount`` and ``speed`` per road link and UTC minute, over rows with valid speeds."""
    minute_totals = (
        filter_valid_event_time(
            stats.filter(is_valid_reading("vspeed") & isnotnull("link"))
        )
        .groupBy("link", period_start("event_time", MINUTE).alias("minute_start"))
        .agg(*partial_total_exprs(col("vspeed")), *extras)
    )
    return join_roads(
        minute_totals.withColumn("speed", mean_speed()), roads, *road_columns
    )
