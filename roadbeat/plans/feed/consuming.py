"""Consume the topic, either in full or from a consumer group's committed offsets."""

from collections.abc import Callable, Sequence
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    shiftright,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from roadbeat.catalog import job
from roadbeat.functions.payloads import (
    is_json,
    json_type,
    get_object_keys,
    decode_payload,
)
from roadbeat.functions.times import parse_bound
from roadbeat.operators.columns import with_column_evaluated_once
from roadbeat.operators.ranges import aggregate_ranges
from roadbeat.operators.sequences import with_running_total
from roadbeat.sources.offsets import Offsets, lookup_partition_offset
from roadbeat.sources.tables import read_table
from roadbeat.sources.topics import (
    Topic,
    read_messages_for_parsing,
    open_topic,
    open_position_topic,
)
from roadbeat.streaming.batches import start_foreach_batch
from roadbeat.streaming.compaction import CompactionPolicy
from roadbeat.streaming.groups import (
    DEFAULT_GROUP,
    Commit,
    ConsumerGroup,
    group_positions,
)
from roadbeat.workspace import materialize, resolve_output_folder

# Consumer lag is aggregated over blocks of 2**16 offsets.
_BLOCK_BITS = 16


def count_messages(messages: DataFrame) -> DataFrame:
    """Return a single row with the message count, including malformed messages."""
    return messages.agg(count("*").alias("total_messages"))


def describe_messages(messages: DataFrame) -> DataFrame:
    """Return each message's JSON text and type without a schema; malformed ones are ``invalid``."""
    text = col("text")
    decoded = with_column_evaluated_once(messages, "text", decode_payload(col("value")))
    with_keys = with_column_evaluated_once(decoded, "keys", get_object_keys(text))
    with_content = with_column_evaluated_once(
        with_keys, "content", when(isnotnull("keys") | is_json(text), text)
    )
    return with_content.select(
        "msg_partition",
        "msg_offset",
        when(isnull("content"), "invalid")
        .otherwise(json_type(text))
        .alias("json_type"),
        array_size("keys").alias("field_count"),
        "content",
        count_messages(messages).scalar().alias("total_messages"),
    )


def get_end_offsets_at(
    messages: DataFrame, timestamps: Sequence[datetime]
) -> list[Offsets]:
    """Return exclusive end offsets per partition for messages received before each timestamp."""
    end_exprs = (
        F.max(when(col("broker_ts") < ts, col("msg_offset"))) + 1 for ts in timestamps
    )
    rows = (
        messages.dropna(subset="msg_partition")
        .groupBy("msg_partition")
        .agg(*end_exprs)
        .collect()
    )
    return [
        {
            partition: offsets[index]
            for partition, *offsets in rows
            if offsets[index] is not None
        }
        for index in range(len(timestamps))
    ]


def summarize_polls(delivered: DataFrame, commits: Sequence[Commit]) -> DataFrame:
    """Summarize a group's polls per partition, given the commits before and after each poll."""
    poll_number = sum(
        (col("batch_id") >= commit.deliveries).cast("int") for commit in commits
    )
    poll_stats = (
        delivered.filter(poll_number > 0)
        .groupBy("msg_partition", poll_number.alias("turn"))
        .agg(count("*").alias("messages"), F.min("msg_offset").alias("first_offset"))
    )
    # A partition discovered by a later poll is reported at its start offset for earlier polls.
    start_offsets = {
        partition: start
        for commit in commits[::-1]
        for partition, start in commit.starts.items()
    }
    offset_rows = [
        (
            partition,
            index,
            commit.offsets.get(partition, start_offsets.get(partition)),
            commit.received.get(partition, 0),
        )
        for index, commit in enumerate(commits[1:], 1)
        for partition in commits[-1].offsets
    ]
    fields = {"msg_partition": pa.int64(), "turn": pa.int32()}
    fields |= {"next_offset": pa.int64(), "received_so_far": pa.int64()}
    table = pa.Table.from_pylist(
        [dict(zip(fields, row)) for row in offset_rows], pa.schema(fields)
    )
    join_keys = ["msg_partition", "turn"]
    polls = delivered.sparkSession.createDataFrame(table).join(
        poll_stats, join_keys, "left"
    )
    return polls.fillna(0, "messages").select(
        *join_keys, "messages", "first_offset", "next_offset", "received_so_far"
    )


def follow(
    spark: SparkSession,
    topic: Topic,
    handler: Callable[[DataFrame], None],
    checkpoint: str,
    interval: float,
) -> StreamingQuery:
    """Stream :func:`describe_messages` output to ``handler``, resuming from the checkpoint.

    ``total_messages`` is counted per micro-batch. The last batch is replayed after a failure.
    Unlike a consumer group, this neither stores the messages nor shares its offsets.
    """

    def process_batch(batch: DataFrame, _: int) -> None:
        handler(describe_messages(batch))

    return start_foreach_batch(
        topic.subscribe(spark), process_batch, checkpoint, interval
    )


def compute_consumer_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute the unread message count and oldest unread timestamp per group and partition.

    Offsets have gaps, so unread messages must be counted. Offset blocks are pre-aggregated once
    for all groups; only the block containing a committed offset is scanned message by message.
    """
    backlog_exprs = [
        count("*").alias("unread_messages"),
        F.min("broker_ts").alias("oldest_unread"),
    ]
    merge_funcs = {"unread_messages": F.sum, "oldest_unread": F.min}
    merge_exprs = [agg_func(name).alias(name) for name, agg_func in merge_funcs.items()]
    messages = messages.withColumn("at", shiftright("msg_offset", _BLOCK_BITS))
    blocks = messages.groupBy("msg_partition", "at").agg(
        *backlog_exprs, F.max("msg_offset").alias("last")
    )
    blocks = materialize(blocks, "offset-blocks")
    partitions = blocks.groupBy("msg_partition").agg(
        struct(*merge_exprs).alias("everything"),
        (F.max("last") + 1).alias("end_offset"),
        F.max("at").alias("high"),
    )

    commit_block = shiftright("committed_offset", _BLOCK_BITS)
    group_offsets = group_positions(commits).withColumns(
        {"at": commit_block, "low": commit_block + 1}
    )
    group_offsets = materialize(group_offsets, "group-positions")
    commit_block_lag = (
        messages.join(group_offsets, ["msg_partition", "at"])
        .filter("msg_offset >= committed_offset")
        .groupBy("group_id", "msg_partition")
        .agg(struct(*backlog_exprs).alias("near"))
    )
    unread_ranges = group_offsets.join(partitions, "msg_partition")
    later_blocks_lag = aggregate_ranges(
        blocks, unread_ranges, ["msg_partition"], merge_funcs, 64 - _BLOCK_BITS
    ).select("msg_partition", "low", struct(*merge_funcs).alias("far"))

    is_uncommitted = isnull("committed_offset")
    unread_count = sum(
        coalesce(f"{part}.unread_messages", lit(0)) for part in ("near", "far")
    )
    oldest_ts = least("near.oldest_unread", "far.oldest_unread")
    return (
        partitions.crossJoin(commits.select("group_id").distinct())
        .join(group_offsets, ["group_id", "msg_partition"], "left")
        .join(commit_block_lag, ["group_id", "msg_partition"], "left")
        .join(later_blocks_lag, ["msg_partition", "low"], "left")
        .select(
            "group_id",
            "msg_partition",
            "committed_offset",
            "end_offset",
            *(
                when(is_uncommitted, col("everything")[name])
                .otherwise(value)
                .alias(name)
                for name, value in {
                    "unread_messages": unread_count,
                    "oldest_unread": oldest_ts,
                }.items()
            ),
            (~is_uncommitted & (col("committed_offset") > col("end_offset"))).alias(
                "past_end"
            ),
        )
    )


@job
def consume_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """List and count all messages in the topic, decoded without a schema."""
    return describe_messages(read_messages_for_parsing(spark, data_dir))


def _open_consumer_group(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    group_id: str,
    topic: str | None,
) -> ConsumerGroup:
    """Open the group shared by all jobs using ``out_dir``, seeded with commits in ``data_dir``."""
    source = open_topic(topic) if topic else open_position_topic(data_dir)
    group = ConsumerGroup(
        spark, source, group_id, resolve_output_folder(spark, out_dir, "groups")
    )
    group.adopt(read_table(spark, data_dir, "consumer_commits"))
    return group


@job
def consume_topic_resume(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    group: str = DEFAULT_GROUP,
    topic: str | None = None,
) -> DataFrame:
    """Consume a consumer group's unread messages and commit its new offsets."""
    consumer_group = _open_consumer_group(spark, data_dir, out_dir, group, topic)
    return consumer_group.consume().select(
        "msg_partition",
        "msg_offset",
        lookup_partition_offset(consumer_group.position().starts).alias("start_offset"),
        length("value").alias("payload_bytes"),
    )


@job
def follow_topic(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    group: str = DEFAULT_GROUP,
    interval: float | None = None,
    topic: str | None = None,
) -> DataFrame:
    """Stream the topic from a group's committed offsets; with ``interval``, run until stopped."""
    consumer_group = _open_consumer_group(spark, data_dir, out_dir, group, topic)
    if interval:
        with consumer_group.compactor(
            CompactionPolicy(grace_seconds=interval)
        ) as compactor:
            consumer_group.follow(interval, compactor=compactor).awaitTermination()
    else:
        consumer_group.follow().awaitTermination()
    offset_block = shiftright("msg_offset", _BLOCK_BITS)
    rows = with_running_total(
        consumer_group.delivered(),
        ["msg_partition"],
        ["msg_offset"],
        offset_block,
        "received_no",
    )
    content = when(col("valid"), col("value").cast("string")).alias("content")
    return rows.select("msg_partition", "msg_offset", "received_no", "valid", content)


@job
def hand_over_consumer_group(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    group: str = DEFAULT_GROUP,
    topic: str | None = None,
    stream_from: str = "01/02/2024 06:00:00",
    stream_until: str = "01/02/2024 12:00:00",
) -> DataFrame:
    """Consume in batch, then streaming, then batch mode again, sharing one group's offsets.

    The stream consumes the messages that arrived between ``stream_from`` and ``stream_until``.
    """
    timestamps = [parse_bound(stream_from), parse_bound(stream_until)]
    consumer_group = _open_consumer_group(spark, data_dir, out_dir, group, topic)
    batch_end_offsets, stream_end_offsets = get_end_offsets_at(
        consumer_group.unread(), timestamps
    )
    commits = [consumer_group.position()]
    consumer_group.consume(batch_end_offsets)
    commits.append(consumer_group.position())
    consumer_group.follow(ends=stream_end_offsets).awaitTermination()
    commits.append(consumer_group.position())
    consumer_group.consume()
    return summarize_polls(
        consumer_group.delivered(), [*commits, consumer_group.position()]
    )


@job
def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag of each consumer group per partition."""
    return compute_consumer_lag(
        open_position_topic(data_dir).read(spark),
        read_table(spark, data_dir, "consumer_commits"),
    )
