"""Data quality checks for store completeness, latency and consistency."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from roadbeat.catalog import job
from roadbeat.functions.readings import is_valid_reading
from roadbeat.functions.times import HOUR, floor_to, parse_time, utc_date
from roadbeat.operators.columns import filter_valid_event_time
from roadbeat.operators.joins import null_safe_join
from roadbeat.operators.quantiles import compute_percentiles
from roadbeat.operators.sequences import with_previous
from roadbeat.schemas import NUMBER_FIELDS, POSITION_FIELDS, TICK_SECONDS
from roadbeat.sources.tables import read_table, read_tables

LATE_SECONDS = 60


def find_count_mismatches(raw: DataFrame, stats: DataFrame) -> DataFrame:
    """Return the (time string, link) keys whose position counts differ between the two stores."""
    zero = lit(0)
    raw_counts = raw.select(
        "time", "link", lit(1).alias("raw_count"), zero.alias("stats_count")
    )
    stats_counts = stats.select("time", "link", zero, "vcount")
    status = (
        when(col("stats_count") == 0, "raw_only")
        .when(col("raw_count") == 0, "stats_only")
        .otherwise("count_differs")
    )
    return (
        raw_counts.union(stats_counts)
        .groupBy("time", "link")
        .agg(*(F.sum(name).alias(name) for name in ("raw_count", "stats_count")))
        .withColumns(
            {"difference": col("stats_count") - col("raw_count"), "status": status}
        )
        .filter(col("difference") != 0)
    )


def profile_field_quality(
    raw: DataFrame, roads: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Count null and invalid values per position field and ingestion date."""
    lookups = {"origin": nodes.select("node"), "destination": nodes.select("node")}
    lookups["link"] = roads.select("link")
    for field, lookup in lookups.items():
        flagged = lookup.toDF(field).withColumn(f"known_{field}", lit(True))
        raw = null_safe_join(raw, flagged, field, "left")
    name = col("name")
    invalid_conditions: dict[str, Column] = {
        "name": (name == "") | name.startswith(" ") | name.endswith(" "),
        "time": parse_time("time").isNull(),
        **{field: isnull(f"known_{field}") for field in lookups},
        **{field: ~is_valid_reading(field) for field in NUMBER_FIELDS},
    }
    counts = (
        struct(
            lit(field).alias("field"),
            count("*").alias("row_count"),
            count_if(isnull(field)).alias("null_count"),
            count_if(isnotnull(field) & invalid_conditions[field]).alias(
                "invalid_count"
            ),
        )
        for field in POSITION_FIELDS
    )
    return (
        raw.groupBy(utc_date("stored_at").alias("stored_date"))
        .agg(array(*counts).alias("counts"))
        .select("stored_date", inline("counts"))
    )


def find_feed_gaps(raw: DataFrame, longer_than: int) -> DataFrame:
    """Find feed-wide gaps of more than ``longer_than`` seconds between consecutive event times."""
    counts_per_second = (
        filter_valid_event_time(raw.groupBy("time").count())
        .groupBy(unix_seconds("event_time").alias("second"))
        .agg(F.sum("count").alias("rows"))
    )
    gap = col("second") - col("previous.second")
    return with_previous(
        counts_per_second, [], "second", ["second", "rows"], keep=gap > longer_than
    ).select(
        timestamp_seconds("previous.second").alias("gap_start"),
        timestamp_seconds("second").alias("gap_end"),
        gap.alias("gap_seconds"),
        col("previous.rows").alias("rows_before"),
        col("rows").alias("rows_after"),
    )


def compute_hourly_ingest_latency(raw: DataFrame) -> DataFrame:
    """Compute exact percentiles of event-to-storage latency in seconds, per ingestion hour."""
    stored_second = col("stored_second")
    delays = (
        filter_valid_event_time(
            raw.groupBy(
                unix_seconds("stored_at").alias("stored_second"), "time"
            ).count()
        )
        .groupBy(
            timestamp_seconds(floor_to(stored_second, HOUR)).alias("stored_hour"),
            (stored_second - unix_seconds("event_time")).alias("delay"),
        )
        .agg(F.sum("count").alias("weight"))
    )
    late_count = when(col("delay") > LATE_SECONDS, col("weight")).otherwise(0)
    totals = delays.groupBy("stored_hour").agg(
        F.sum(late_count).alias("late_rows"), F.max("delay").alias("max_delay")
    )
    return (
        compute_percentiles(
            delays, ["stored_hour"], "delay", {"p50_delay": 50, "p95_delay": 95}
        )
        .join(totals, "stored_hour")
        .withColumnRenamed("total", "row_count")
        .select(
            "stored_hour",
            "row_count",
            "late_rows",
            "p50_delay",
            "p95_delay",
            "max_delay",
        )
    )


@job
def reconcile_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the statistics store with the raw store to find missing or duplicate positions."""
    return find_count_mismatches(
        *read_tables(spark, data_dir, "raw_positions", "link_stats")
    )


@job
def raw_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and invalid values per field and day to show when a producer sent bad data."""
    return profile_field_quality(
        *read_tables(spark, data_dir, "raw_positions", "road_links", "road_nodes")
    )


@job
def feed_gaps(
    spark: SparkSession, data_dir: str, longer_than: int = 2 * TICK_SECONDS
) -> DataFrame:
    """List feed outages: by default, more than two ticks without any position."""
    return find_feed_gaps(read_table(spark, data_dir, "raw_positions"), longer_than)


@job
def ingest_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure hourly ingestion latency for the raw store."""
    return compute_hourly_ingest_latency(read_table(spark, data_dir, "raw_positions"))
