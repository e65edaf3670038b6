"""Pipeline stages that build reports from the statistics store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roadbeat.catalog import job
from roadbeat.functions import times
from roadbeat.operators.columns import with_event_time
from roadbeat.plans.reports.time_range import (
    LONG_END,
    LONG_START,
    to_edge_records,
    in_text_range,
    in_time_range,
    build_range_report,
    require_statistics,
)
from roadbeat.sources.tables import read_table

_STORED_COLUMNS = ("doc_id", "time", "link", "vcount", "vspeed")


def _report(spark: SparkSession, data_dir: str, start: str, end: str) -> DataFrame:
    return build_range_report(read_table(spark, data_dir, "link_stats"), start, end)


@job
def stats_scan(
    spark: SparkSession,
    data_dir: str,
    start: str | None = None,
    end: str | None = None,
    link: str | None = None,
) -> DataFrame:
    """Read all columns of the statistics store, optionally filtered by time range and link.

    For stores written by roadbeat, row groups that cannot match the filters are skipped.
    """
    stats = read_table(spark, data_dir, "link_stats")
    filtered = stats if link is None else stats.filter(col("link") == link)
    if start or end:
        filtered = in_time_range(
            filtered, start or "1/1/0001 0:0:0", end or "31/12/9999 23:59:59"
        )
    return filtered.select(*stats.columns)


@job
def require_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the statistics store for reporting and select the required columns."""
    return require_statistics(read_table(spark, data_dir, "link_stats")).select(
        *_STORED_COLUMNS
    )


@job
def parse_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each stored time string into a timestamp, or null if it is unparseable."""
    stats = with_event_time(read_table(spark, data_dir, "link_stats"))
    return stats.select("doc_id", "time", "event_time")


@job
def format_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format ``stored_at`` as a time string for comparison with the ``time`` column."""
    stats = read_table(spark, data_dir, "link_stats")
    return stats.select(
        "doc_id", "time", times.format_time("stored_at").alias("stored_time")
    )


@job
def time_range(
    spark: SparkSession, data_dir: str, start: str = LONG_START, end: str = LONG_END
) -> DataFrame:
    """Return the rows in a time range, comparing times chronologically."""
    return in_time_range(read_table(spark, data_dir, "link_stats"), start, end).select(
        *_STORED_COLUMNS
    )


@job
def time_range_text(
    spark: SparkSession, data_dir: str, start: str = LONG_START, end: str = LONG_END
) -> DataFrame:
    """Return the rows in a time range, comparing time strings lexicographically."""
    return in_text_range(read_table(spark, data_dir, "link_stats"), start, end).select(
        *_STORED_COLUMNS
    )


@job
def require_rows(
    spark: SparkSession, data_dir: str, start: str = LONG_START, end: str = LONG_END
) -> DataFrame:
    """Count the rows in a time range, and fail if there are none."""
    return _report(spark, data_dir, start, end).select(
        col("candidates").alias("rows_in_range")
    )


@job
def min_vcount_link(
    spark: SparkSession, data_dir: str, start: str = LONG_START, end: str = LONG_END
) -> DataFrame:
    """Return the row with the lowest vehicle count in a time range."""
    min_vcount = _report(spark, data_dir, start, end).select("least.*")
    return min_vcount.select("doc_id", "event_time", "link", "vcount")


@job
def max_vspeed_link(
    spark: SparkSession, data_dir: str, start: str = LONG_START, end: str = LONG_END
) -> DataFrame:
    """Return the row with the highest mean speed in a time range."""
    max_vspeed = _report(spark, data_dir, start, end).select("fastest.*")
    return max_vspeed.select("doc_id", "event_time", "link", "vspeed")


@job
def report_struct(
    spark: SparkSession, data_dir: str, start: str = LONG_START, end: str = LONG_END
) -> DataFrame:
    """Return the link report as two records."""
    return to_edge_records(_report(spark, data_dir, start, end))
