"""Occupancy and speed of links by hour, day and week."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    isnotnull,
    isnull,
    lit,
    row_number,
    struct,
    try_divide,
    weekday,
    when,
)

from roadbeat.catalog import job
from roadbeat.functions.readings import finite_or_null
from roadbeat.functions.times import utc_date, utc_hour
from roadbeat.operators.columns import filter_valid_event_time
from roadbeat.operators.link_stats import (
    merge_total_exprs,
    aggregate_by_link_and_time,
    mean_speed,
)
from roadbeat.plans.reports.time_range import LONG_END, LONG_START, in_time_range
from roadbeat.sources.tables import read_table, read_tables


def _aggregate_link_periods(stats: DataFrame, *period_cols: str) -> DataFrame:
    """Aggregate totals, distinct timestamps (``times``) and peak ``vcount`` per link and period."""
    period_exprs = {
        "event_date": utc_date("event_time"),
        "event_hour": utc_hour("event_time"),
    }
    return (
        aggregate_by_link_and_time(stats, finite_or_null("vspeed"))
        .groupBy("link", *(period_exprs[name].alias(name) for name in period_cols))
        .agg(
            *merge_total_exprs(),
            count("*").alias("times"),
            F.max("vcount").alias("peak_vcount")
        )
    )


def roll_up(stats: DataFrame) -> DataFrame:
    """Roll up positions, mean speed and timestamp counts at the hour, day, link and total levels."""
    # Links share timestamps, so the grand total needs a distinct count; other levels are additive.
    time_strings = stats.filter(isnotnull("link")).select("time").distinct()
    num_timestamps = (
        filter_valid_event_time(time_strings).agg(count_distinct("event_time")).scalar()
    )
    level = (
        when(isnull("link"), "total")
        .when(isnull("event_date"), "link")
        .when(isnull("event_hour"), "day")
        .otherwise("hour")
    )
    return (
        _aggregate_link_periods(stats, "event_date", "event_hour")
        .rollup("link", "event_date", "event_hour")
        .agg(*merge_total_exprs(), F.sum("times").alias("times"))
        .select(
            level.alias("level"),
            "link",
            "event_date",
            "event_hour",
            col("vcount").alias("positions"),
            mean_speed().alias("mean_speed"),
            when(isnull("link"), num_timestamps)
            .otherwise(col("times"))
            .alias("observed_times"),
        )
    )


def compute_daily_rankings(stats: DataFrame, places: int) -> DataFrame:
    """Return each day's top ``places`` links by lowest occupancy, highest occupancy and speed."""
    occupancy = col("vcount") / col("times")
    rankings = {
        "least_occupied": (occupancy, 1),
        "busiest": (occupancy, -1),
        "fastest": (mean_speed(), -1),
    }
    ranking_structs = (
        struct(
            lit(name).alias("ranking"),
            score.alias("score"),
            (score * sign).alias("key"),
        )
        for name, (score, sign) in rankings.items()
    )
    # Filtering on the rank lets Spark apply the top-N limit per partition before the shuffle.
    rank_window = Window.partitionBy("event_date", "ranking").orderBy("key", "link")
    return (
        _aggregate_link_periods(stats, "event_date")
        .select("event_date", "link", inline(array(*ranking_structs)))
        .filter(isnotnull("score"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= places)
        .select("event_date", "ranking", "place", "link", "score")
    )


def compute_zero_filled_occupancy(
    stats: DataFrame, roads: DataFrame, start: str, end: str
) -> DataFrame:
    """Compute the occupancy of every road link across all timestamps observed in a range.

    An empty link has no stored row, so the standard report never sees a count of zero. Here the
    zeros are derived from the number of distinct timestamps and are never materialised as rows.
    """
    times_in_range = in_time_range(stats.select("time").distinct(), start, end)
    num_timestamps = col("moments")
    num_occupied = coalesce("occupied", lit(0))
    link_occupancy = (
        in_time_range(stats, start, end)
        .groupBy("link", "event_time")
        .agg(F.sum("vcount").alias("vcount"))
        .groupBy("link")
        .agg(
            count("*").alias("occupied"),
            F.min("vcount").alias("lowest"),
            F.max("vcount").alias("highest"),
            F.sum("vcount").alias("total"),
        )
    )
    return (
        roads.join(link_occupancy, "link", "left")
        .withColumn(
            "moments", times_in_range.agg(count_distinct("event_time")).scalar()
        )
        .select(
            "link",
            num_occupied.alias("occupied_moments"),
            (num_timestamps - num_occupied).alias("empty_moments"),
            when(num_occupied < num_timestamps, 0)
            .otherwise(col("lowest"))
            .alias("min_vcount"),
            when(num_timestamps > 0, coalesce("highest", lit(0))).alias("max_vcount"),
            try_divide(coalesce("total", lit(0)), num_timestamps).alias("mean_vcount"),
        )
    )


def compute_weekly_profile(stats: DataFrame) -> DataFrame:
    """Compute typical occupancy and speed per link, weekday (1 is Monday) and UTC hour."""
    return (
        _aggregate_link_periods(stats, "event_date", "event_hour")
        .groupBy("link", (weekday("event_date") + 1).alias("weekday"), "event_hour")
        .agg(
            count("*").alias("days"),
            (F.sum("vcount") / F.sum("times")).alias("mean_vcount"),
            F.max("peak_vcount").alias("peak_vcount"),
            try_divide(F.sum("speed_sum"), F.sum("speed_weight")).alias("mean_speed"),
        )
    )


@job
def link_stats_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each link by hour, by day and overall, with a total for the network."""
    return roll_up(read_table(spark, data_dir, "link_stats"))


@job
def top_links_by_day(spark: SparkSession, data_dir: str, places: int = 5) -> DataFrame:
    """Rank the least-occupied, busiest and fastest links for each day."""
    return compute_daily_rankings(read_table(spark, data_dir, "link_stats"), places)


@job
def link_occupancy_with_zeros(
    spark: SparkSession, data_dir: str, start: str = LONG_START, end: str = LONG_END
) -> DataFrame:
    """Compute the occupancy of every road link over a time range, treating missing rows as zero."""
    stats, roads = read_tables(spark, data_dir, "link_stats", "road_links")
    return compute_zero_filled_occupancy(stats, roads, start, end)


@job
def link_weekly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each link's weekly profile as a baseline for hourly comparisons."""
    return compute_weekly_profile(read_table(spark, data_dir, "link_stats"))
