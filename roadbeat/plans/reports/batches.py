"""Batch link reports computed in a single pass over the statistics store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, unix_seconds, when

from roadbeat.catalog import job
from roadbeat.functions.times import parse_time, utc_date
from roadbeat.operators.columns import (
    with_column_evaluated_once,
    filter_valid_event_time,
)
from roadbeat.operators.extremes import (
    EXTREMES_MERGE_FUNCS,
    extremes_agg_exprs,
    flatten_extremes,
)
from roadbeat.operators.joins import null_safe_join
from roadbeat.operators.ranges import aggregate_ranges
from roadbeat.sources.stores import save_partitioned
from roadbeat.sources.tables import read_table, read_tables
from roadbeat.workspace import resolve_output_folder

# Bits needed to represent the Unix time in seconds for any four-digit year.
_SECOND_BITS = 38


def build_batch_reports(requests: DataFrame, stats: DataFrame) -> DataFrame:
    """Build the link report for each request's time range.

    A request that cannot be served gets the ``status`` ``invalid`` or ``empty`` and does not
    affect the others. The statistics are pre-aggregated to one row per ``time``, which also avoids
    parsing the same time string repeatedly.
    """
    extremes_by_time = filter_valid_event_time(
        stats.groupBy("time").agg(*extremes_agg_exprs(stats))
    )
    points = extremes_by_time.withColumn("at", unix_seconds("event_time"))
    for bound_col, time_col in {"low": "start_time", "high": "end_time"}.items():
        requests = with_column_evaluated_once(
            requests, bound_col, unix_seconds(parse_time(time_col))
        )
    ranges = requests.filter(col("low") <= col("high"))
    extremes_by_range = aggregate_ranges(
        points, ranges, [], EXTREMES_MERGE_FUNCS, _SECOND_BITS
    )
    status = (
        when(isnull("low") | isnull("high"), "invalid")
        .when(isnull("candidates"), "empty")
        .otherwise("ok")
    )
    return null_safe_join(requests, extremes_by_range, ["low", "high"], "left").select(
        "request_id",
        status.alias("status"),
        coalesce("candidates", lit(0)).alias("rows_in_range"),
        *flatten_extremes(),
    )


def daily_reports(stats: DataFrame) -> DataFrame:
    """Build the link report for each UTC day that has statistics."""
    valid_stats = filter_valid_event_time(stats)
    return (
        valid_stats.groupBy(utc_date("event_time").alias("event_date"))
        .agg(*extremes_agg_exprs(valid_stats))
        .select(
            "event_date",
            col("candidates").alias("row_count"),
            *flatten_extremes(with_times=True),
        )
    )


@job
def link_report_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a link report for every row of the ``report_requests`` table."""
    return build_batch_reports(
        *read_tables(spark, data_dir, "report_requests", "link_stats")
    )


@job
def link_report_daily(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one link report per day; a rerun overwrites only the date partitions that it covers."""
    reports = daily_reports(read_table(spark, data_dir, "link_stats"))
    path = resolve_output_folder(spark, out_dir, "daily-reports")
    return save_partitioned(reports, path, "event_date", keep_others=True)
