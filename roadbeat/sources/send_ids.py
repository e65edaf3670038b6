"""Idempotency keys that distinguish resent messages from distinct ones with the same payload.

The broker does not deduplicate, and both task retries and job reruns send messages twice.
Deduplicating by payload would be wrong, since a run can legitimately contain identical rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    current_timestamp,
    explode,
    isnull,
    least,
    left,
    lit,
    sequence,
    sha2,
    struct,
    unhex,
    when,
)

from roadbeat.functions.times import HOUR

DEDUP_WINDOW_SECONDS = HOUR

# Identical messages are numbered in blocks to keep array sizes bounded.
_COPIES_PER_BLOCK = 10_000


def with_send_ids(messages: DataFrame, label: str) -> DataFrame:
    """Return each ``value`` with a 16-byte ``send_id``, sorted within partitions by any ``tick``.

    The ID is a hash of the label, the value and its index among identical values, so a retry
    produces the same IDs regardless of row order or partitioning. This requires one shuffle.
    """
    tick = F.min("tick") if "tick" in messages.columns else lit(0)
    counts_df = messages.groupBy("value").agg(
        count("*").alias("copies"), tick.alias("tick")
    )
    block_starts = sequence(lit(1).cast("long"), "copies", lit(_COPIES_PER_BLOCK))
    copy_numbers = sequence(
        "first", least("copies", col("first") + _COPIES_PER_BLOCK - 1)
    )
    hash_input = concat_ws("/", lit(label), "copy", sha2("value", 256))
    return (
        counts_df.sortWithinPartitions("tick")
        .withColumn("first", explode(block_starts))
        .withColumn("copy", explode(copy_numbers))
        .select("value", unhex(left(sha2(hash_input, 256), lit(32))).alias("send_id"))
    )


def deduplicate_by_send_id(
    messages: DataFrame, window_seconds: int = DEDUP_WINDOW_SECONDS
) -> DataFrame:
    """Deduplicate messages by ``send_id``, keeping all messages that have none.

    A stream keeps each ID in state for ``window_seconds`` after reading it, even across restarts;
    0 disables deduplication. The watermark uses processing time rather than event time, so no
    message is ever dropped as late.
    """
    if "send_id" not in messages.columns or not window_seconds:
        return messages
    fallback_key = when(isnull("send_id"), struct("msg_partition", "msg_offset"))
    keyed_df = messages.withColumn("_place", fallback_key)
    key_cols = ["send_id", "_place"]
    if not messages.isStreaming:
        return keyed_df.dropDuplicates(key_cols).drop("_place")
    timestamped_df = keyed_df.withColumn("_read_at", current_timestamp())
    watermarked_df = timestamped_df.withWatermark(
        "_read_at", f"{window_seconds} seconds"
    )
    return watermarked_df.dropDuplicatesWithinWatermark(key_cols).drop(
        "_place", "_read_at"
    )
