"""Reports on the least-occupied and fastest links in a time range."""

from typing import Any

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, col, isnotnull, struct, when

from roadbeat.catalog import job
from roadbeat.functions.times import date_overlaps_text_range, pad_bound, parse_bound
from roadbeat.operators.columns import (
    filter_between_or_null,
    require_columns,
    with_event_time,
)
from roadbeat.operators.extremes import extremes_agg_exprs, flatten_extremes
from roadbeat.operators.link_stats import merge_statistics
from roadbeat.sources.tables import read_table

# Default report ranges: six months and 30 minutes.
LONG_START = "01/01/2024 00:00:00"
LONG_END = "28/06/2024 23:59:59"
SHORT_START = "31/01/2024 23:45:00"
SHORT_END = "01/02/2024 00:15:00"

EMPTY_RANGE_MESSAGE = "The time range holds no link statistics."


def require_statistics(stats: DataFrame) -> DataFrame:
    """Return ``stats``, or raise ``ValueError`` if a column required for reports is missing."""
    time_col = "event_time" if "event_time" in stats.columns else "time"
    return require_columns(stats, time_col, "link", "vcount", "vspeed")


def in_time_range(stats: DataFrame, start: str, end: str) -> DataFrame:
    """Filter to rows with an event time between ``start`` and ``end``, inclusive.

    If the store is partitioned by ``event_date``, partitions outside the range are pruned.
    """
    start_ts = parse_bound(start)
    end_ts = parse_bound(end)
    stats = filter_between_or_null(stats, "event_date", start_ts.date(), end_ts.date())
    stats = filter_between_or_null(stats, "event_time", start_ts, end_ts)
    is_in_range = col("event_time").between(start_ts.isoformat(), end_ts.isoformat())
    return with_event_time(stats).filter(is_in_range)


def in_text_range(stats: DataFrame, start: str, end: str) -> DataFrame:
    """Filter to rows whose ``time`` is lexicographically between the padded bounds, inclusive.

    Day-first strings do not sort chronologically: 29 January comes after 28 June. This exists to
    reproduce legacy reports. If the store is partitioned by ``event_date``, the scan is pruned to
    dates with a string representation in the range, plus the null partition.
    """
    padded_start = pad_bound(start)
    padded_end = pad_bound(end)
    if "event_date" in stats.columns:
        event_date = col("event_date").cast("date")
        stats = stats.filter(
            event_date.isNull()
            | date_overlaps_text_range(event_date, padded_start, padded_end)
        )
    return stats.filter(col("time").between(padded_start, padded_end))


def fail_if_empty(summary: DataFrame, count_col: str) -> DataFrame:
    """Lazily assert that ``count_col`` of a one-row summary is positive, without an extra scan."""
    return summary.filter(assert_true(col(count_col) > 0, EMPTY_RANGE_MESSAGE).isNull())


def build_range_report(
    stats: DataFrame,
    start: str,
    end: str,
    *,
    merge: bool = False,
    as_text: bool = False
) -> DataFrame:
    """Return one row with the range's ``candidates`` count and ``least`` and ``fastest`` records.

    Stored rows are compared as is, unless ``merge`` first aggregates them by event time and link.
    Unparseable bounds and missing columns raise ``ValueError`` immediately; an empty range fails
    when the result is evaluated.
    """
    range_stats = (in_text_range if as_text else in_time_range)(
        require_statistics(stats), start, end
    )
    if merge or "doc_id" not in range_stats.columns:
        range_stats = with_event_time(range_stats)
    if merge:
        range_stats = merge_statistics(range_stats, "event_time", "link")
    return fail_if_empty(
        range_stats.agg(*extremes_agg_exprs(range_stats)), "candidates"
    )


def to_edge_records(report: DataFrame) -> DataFrame:
    """Convert a report to the ``min_vcount_edge`` and ``max_vspeed_edge`` structs."""
    fastest = struct("fastest.link", "fastest.vspeed")
    return report.select(
        struct("least.link", "least.vcount").alias("min_vcount_edge"),
        when(isnotnull("fastest"), fastest).alias("max_vspeed_edge"),
    )


def fetch_report(
    stats: DataFrame,
    start: str,
    end: str,
    *,
    merge: bool = False,
    as_text: bool = False
) -> dict[str, Any]:
    """Collect a report's two records as a dictionary; raise ``ValueError`` for an empty range."""
    edges = to_edge_records(
        build_range_report(stats, start, end, merge=merge, as_text=as_text)
    )
    try:
        return edges.collect()[0].asDict(recursive=True)
    except SparkRuntimeException as error:
        if EMPTY_RANGE_MESSAGE in str(error):
            raise ValueError(EMPTY_RANGE_MESSAGE) from None
        raise


def build_merged_report(stats: DataFrame, start: str, end: str) -> DataFrame:
    """Build the report from statistics merged by time and link, with the time of each extreme."""
    return build_range_report(stats, start, end, merge=True).select(
        *flatten_extremes(with_times=True), col("candidates").alias("groups_in_range")
    )


@job
def link_report(
    spark: SparkSession, data_dir: str, start: str = LONG_START, end: str = LONG_END
) -> DataFrame:
    """Report the least-occupied and fastest links among the stored rows in a time range."""
    report = build_range_report(read_table(spark, data_dir, "link_stats"), start, end)
    return report.select(*flatten_extremes(), col("candidates").alias("rows_in_range"))


@job
def link_report_text_range(
    spark: SparkSession, data_dir: str, start: str = LONG_START, end: str = LONG_END
) -> DataFrame:
    """Build the link report with times compared as strings, to reproduce legacy reports."""
    report = build_range_report(
        read_table(spark, data_dir, "link_stats"), start, end, as_text=True
    )
    return report.select(*flatten_extremes(), col("candidates").alias("rows_in_range"))


@job
def link_report_merged(
    spark: SparkSession, data_dir: str, start: str = SHORT_START, end: str = SHORT_END
) -> DataFrame:
    """Build the link report after merging partial aggregates, so none is reported as an extreme."""
    return build_merged_report(read_table(spark, data_dir, "link_stats"), start, end)
