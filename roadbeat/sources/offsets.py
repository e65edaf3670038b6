"""Compute a topic's per-partition offset ranges and filter messages by offset.

A topic has a small, fixed number of partitions, so per-partition values fit on the driver.
"""

import json
import math
from collections.abc import Iterator, Mapping
from functools import lru_cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, from_json, get, lit, pmod

from roadbeat.session import clone_session

Offsets = Mapping[int, int]

# Maximum number of terms in the pushdown filter used to skip Parquet files.
_MAX_FILTER_TERMS = 64
# Only Spark's V2 file source can compute aggregates from Parquet footers.
_AGGREGATE_PUSHDOWN_CONF = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


class OffsetRange(NamedTuple):
    """A partition's offsets, from ``first`` (inclusive) to ``end`` (exclusive). May have gaps."""

    first: int
    end: int
    messages: int | None = None


def lookup_partition_offset(offsets: Offsets) -> Column:
    """Look up the offset for a message's partition, or null if there is none.

    Spark map lookups are linear, so partitions are hashed into buckets of about one entry each.
    """
    buckets = [[] for _ in range(len(offsets) or 1)]
    for entry in offsets.items():
        buckets[entry[0] % len(buckets)].append(entry)
    hash_table = from_json(lit(json.dumps(buckets)), "ARRAY<ARRAY<ARRAY<BIGINT>>>")
    partition = col("msg_partition")
    bucket = get(hash_table, pmod(partition, len(buckets)).cast("int"))
    # The lambda also excludes the filters below from whole-stage codegen, where their many
    # predicates would generate a method too large for the JVM to compile.
    return get(F.filter(bucket, lambda entry: entry[0] == partition), 0)[1]


def _group_partitions_by_offset(offsets: Offsets) -> Iterator[list[int]]:
    """Sort partitions by offset and split them into at most ``_MAX_FILTER_TERMS`` groups."""
    partitions = sorted(offsets, key=offsets.get)
    group_size = math.ceil(len(offsets) / _MAX_FILTER_TERMS) or 1
    return (
        partitions[i : i + group_size] for i in range(0, len(partitions), group_size)
    )


def at_or_after(start_offsets: Offsets) -> Column:
    """Build a filter for messages at or after ``start_offsets``, keeping unlisted partitions.

    The exact check is combined with simple bounds that can be pushed down to the scan.
    """
    partition = col("msg_partition")
    offset = col("msg_offset")
    bounds = ~partition.isin(list(start_offsets))
    for group in _group_partitions_by_offset(start_offsets):
        bounds |= partition.isin(group) & (offset >= start_offsets[group[0]])
    return bounds & coalesce(
        offset >= lookup_partition_offset(start_offsets), lit(True)
    )


def before(end_offsets: Offsets) -> Column:
    """Build a filter for messages before ``end_offsets``, dropping unlisted partitions."""
    partition = col("msg_partition")
    offset = col("msg_offset")
    bounds = lit(False)
    for group in _group_partitions_by_offset(end_offsets):
        bounds |= partition.isin(group) & (offset < end_offsets[group[-1]])
    return bounds & (offset < lookup_partition_offset(end_offsets))


def resolve_start_offsets(
    offsets: Offsets, ranges: Mapping[int, OffsetRange]
) -> dict[int, int]:
    """Return each partition's requested offset, or its earliest if missing or out of range."""
    requested = {
        partition: offsets.get(partition, bounds.first)
        for partition, bounds in ranges.items()
    }
    return {
        partition: (
            requested[partition]
            if bounds.first <= requested[partition] <= bounds.end
            else bounds.first
        )
        for partition, bounds in ranges.items()
    }


def _aggregate_offset_ranges(messages: DataFrame, *group_cols: str) -> DataFrame:
    return messages.groupBy(*group_cols).agg(
        F.min("msg_offset").alias("first"),
        F.max("msg_offset").alias("last"),
        F.count("*").alias("messages"),
    )


def offset_ranges_from_rows(messages: DataFrame) -> DataFrame:
    """Scan the partition and offset columns for each partition's min/max offset and row count."""
    return _aggregate_offset_ranges(
        messages.dropna(subset=["msg_partition", "msg_offset"]), "msg_partition"
    )


@lru_cache(maxsize=4)
def _get_footer_session(spark: SparkSession) -> SparkSession:
    return clone_session(spark, _AGGREGATE_PUSHDOWN_CONF)


def offset_ranges_from_footers(
    spark: SparkSession, folder: str, schema: str, *partition_cols: str
) -> DataFrame:
    """Compute offset ranges from Parquet footers alone. Requires a folder per topic partition.

    ``schema`` must list the columns in file order, since Spark looks up column statistics by
    position. ``partition_cols`` names the folder partition columns, with the topic partition last.
    """
    *outer_cols, topic_partition_col = partition_cols
    columns = [
        schema,
        *(f"{name} STRING" for name in outer_cols),
        f"{topic_partition_col} BIGINT",
    ]
    messages = (
        _get_footer_session(spark).read.schema(", ".join(columns)).parquet(folder)
    )
    return (
        _aggregate_offset_ranges(messages, *partition_cols)
        .groupBy(col(topic_partition_col).alias("msg_partition"))
        .agg(F.min("first"), F.max("last"), F.sum("messages"))
        .toDF("msg_partition", "first", "last", "messages")
    )


def collect_offset_ranges(ranges_df: DataFrame) -> dict[int, OffsetRange]:
    """Collect offset ranges to the driver as a dict keyed by partition."""
    return {
        partition: OffsetRange(first, last + 1, count)
        for partition, first, last, count in ranges_df.collect()
    }
