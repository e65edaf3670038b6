"""Maintenance of the append-only stores: migration, deduplication, compaction and backfill."""

import uuid
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull, lit, struct

from roadbeat.catalog import job
from roadbeat.functions.readings import finite_or_null
from roadbeat.functions.times import format_time
from roadbeat.operators.columns import (
    filter_between_or_null,
    with_event_date,
    with_event_time,
)
from roadbeat.operators.link_stats import mean_speed, partial_total_exprs
from roadbeat.schemas import POSITION_FIELDS
from roadbeat.sources.folders import exists, move_folder
from roadbeat.sources.stores import save_clustered, save_table, write_clustered
from roadbeat.sources.tables import read_table, read_tables
from roadbeat.workspace import resolve_output_folder


def migrate_time_columns(raw: DataFrame) -> DataFrame:
    """Derive timestamp, date and zero-padded string columns from ``time``; null if unparseable."""
    return with_event_date(raw).select(
        "doc_id",
        "event_time",
        "event_date",
        format_time("event_time").alias("padded_time"),
        *POSITION_FIELDS,
    )


def split_identifiable(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into those with a name and a parseable time, and those missing either."""
    parsed = with_event_time(raw)
    is_identifiable = isnotnull("name") & isnotnull("event_time")
    return parsed.filter(is_identifiable), parsed.filter(~is_identifiable)


def last_versions(df: DataFrame) -> DataFrame:
    """Return the latest row per vehicle and event time, with the version count in ``copies``."""
    value_fields = [name for name in POSITION_FIELDS if name not in ("name", "time")]
    return (
        df.groupBy("name", "event_time")
        .agg(
            F.max(struct("doc_id", *value_fields)).alias("last"),
            count("*").alias("copies"),
        )
        .select("name", "event_time", "last.*", "copies")
    )


def compact(stats: DataFrame) -> DataFrame:
    """Aggregate statistics to one row per event time and link.

    ``speed_weight`` is retained so the mean can be merged with later rows.
    """
    return (
        with_event_time(stats)
        .groupBy("event_time", "link")
        .agg(
            *partial_total_exprs(finite_or_null("vspeed")),
            count("*").alias("row_count"),
        )
        .withColumn("vspeed", mean_speed())
        .select("event_time", "link", "vcount", "vspeed", "speed_weight", "row_count")
    )


def backfill(raw: DataFrame, store_path: str, first_day: date, last_day: date) -> None:
    """Rebuild a range of daily partitions in a statistics store from the raw rows.

    New partitions are staged in a hidden ``_backfill`` folder in the store and renamed into
    place only once all are complete. Replaced partitions are moved to that folder as a backup,
    as are existing partitions for days with no raw rows.
    """
    rebuilt = (
        with_event_date(filter_between_or_null(raw, "event_date", first_day, last_day))
        .filter(col("event_date").between(first_day, last_day))
        .groupBy("event_date", "event_time", "link")
        .agg(count("*").alias("vcount"), avg(finite_or_null("speed")).alias("vspeed"))
        .withColumn("rebuilt", lit(True))
    )
    spark = raw.sparkSession
    staging_dir = f"{store_path}/_backfill/{uuid.uuid4().hex}"
    write_clustered(rebuilt, f"{staging_dir}/new")
    for offset in range((last_day - first_day).days + 1):
        partition = f"event_date={first_day + timedelta(days=offset)}"
        live_path = f"{store_path}/{partition}"
        staged_path = f"{staging_dir}/new/{partition}"
        is_staged = exists(spark, staged_path)
        if exists(spark, live_path):
            move_folder(spark, live_path, f"{staging_dir}/replaced/{partition}")
        if is_staged:
            move_folder(spark, staged_path, live_path)


def _save_by_day(df: DataFrame, path: str) -> DataFrame:
    return save_clustered(with_event_date(df), path).select(*df.columns)


@job
def migrate_raw_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rewrite the raw store with typed timestamps and daily partitions for partition pruning."""
    migrated = migrate_time_columns(read_table(spark, data_dir, "raw_positions"))
    return _save_by_day(migrated, resolve_output_folder(spark, out_dir, "raw-by-day"))


@job
def dedupe_raw_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Keep the latest version of each position, and quarantine rows missing a name or valid time."""
    folder = resolve_output_folder(spark, out_dir, "raw-deduplicated")
    identifiable, quarantined = split_identifiable(
        read_table(spark, data_dir, "raw_positions")
    )
    save_table(quarantined, f"{folder}/quarantine")
    return _save_by_day(last_versions(identifiable), f"{folder}/positions")


@job
def compact_link_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compact the statistics store to one row per event time and link, partitioned by day."""
    compacted = compact(read_table(spark, data_dir, "link_stats"))
    return _save_by_day(
        compacted, resolve_output_folder(spark, out_dir, "stats-compacted")
    )


@job
def backfill_link_stats(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_day: str = "2024-01-31",
    last_day: str = "2024-02-01",
) -> DataFrame:
    """Copy the statistics store into daily partitions, then backfill a date range from raw rows."""
    raw, stats = read_tables(spark, data_dir, "raw_positions", "link_stats")
    store_path = resolve_output_folder(spark, out_dir, "stats-backfilled")
    stats_copy = with_event_date(stats).select(
        "event_time",
        "link",
        "vcount",
        "vspeed",
        lit(False).alias("rebuilt"),
        "event_date",
    )
    write_clustered(stats_copy, store_path)
    backfill(
        raw, store_path, date.fromisoformat(first_day), date.fromisoformat(last_day)
    )
    return spark.read.schema(stats_copy.schema).parquet(store_path).drop("event_date")
