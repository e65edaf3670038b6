"""Ingestion stages, from the topic to the raw and statistics stores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, schema_of_variant

from roadbeat.catalog import job
from roadbeat.functions.payloads import parse_json_variant, decode_payload
from roadbeat.operators.columns import with_column_evaluated_once
from roadbeat.operators.link_stats import compute_link_statistics
from roadbeat.operators.positions import decode, flatten, with_payload
from roadbeat.plans.feed.consuming import describe_messages
from roadbeat.schemas import POSITION_FIELDS
from roadbeat.sources.tables import read_table
from roadbeat.sources.topics import read_messages_for_parsing, open_position_topic
from roadbeat.streaming.batches import drain_and_stop
from roadbeat.streaming.counting import MessageCounter, start_counting
from roadbeat.streaming.ingest import (
    PREVIEW_ROWS,
    Destination,
    append_raw,
    append_statistics,
    messages_to_positions,
    preview_positions,
)
from roadbeat.workspace import resolve_output_folder

_MESSAGE_ID_COLUMNS = ("msg_partition", "msg_offset")


@job
def topic_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON content of each message, or null if it has none."""
    return describe_messages(read_messages_for_parsing(spark, data_dir)).select(
        *_MESSAGE_ID_COLUMNS, "content"
    )


@job
def message_count(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the topic's messages with a streaming query; a rerun reads only new messages."""
    checkpoint = resolve_output_folder(spark, out_dir, "count")
    drain_and_stop(
        start_counting(open_position_topic(data_dir).subscribe(spark), checkpoint)
    )
    total = MessageCounter(spark, checkpoint).tally().messages
    return spark.range(total, total + 1, numPartitions=1).toDF("total_messages")


@job
def payload_to_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each payload to a string, or null if it is not valid UTF-8."""
    messages = open_position_topic(data_dir).read(spark)
    return messages.select(
        *_MESSAGE_ID_COLUMNS, decode_payload(col("value")).alias("text")
    )


@job
def json_decode_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message with the position schema and flag whether it is a JSON object."""
    parsed = with_payload(read_messages_for_parsing(spark, data_dir))
    flagged = parsed.withColumn("is_object", isnotnull("payload"))
    return flatten(flagged).select(*_MESSAGE_ID_COLUMNS, "is_object", *POSITION_FIELDS)


@job
def json_decode_dynamic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message as a variant and return its inferred schema."""
    messages = read_messages_for_parsing(spark, data_dir)
    parsed = with_column_evaluated_once(
        messages, "parsed", parse_json_variant(decode_payload(col("value")))
    )
    return parsed.select(
        *_MESSAGE_ID_COLUMNS, schema_of_variant("parsed").alias("shape")
    )


@job
def flatten_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each message into a row of the eight position fields."""
    return messages_to_positions(read_messages_for_parsing(spark, data_dir)).select(
        *POSITION_FIELDS
    )


@job
def batch_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first twenty positions on the topic, ordered by broker timestamp."""
    messages = open_position_topic(data_dir).read(spark)
    return preview_positions(
        decode(messages.orderBy("broker_ts", *_MESSAGE_ID_COLUMNS).limit(PREVIEW_ROWS))
    )


@job
def link_vehicle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored positions per time string and link."""
    stats = compute_link_statistics(read_table(spark, data_dir, "raw_positions"))
    return stats.select("time", "link", "vcount")


@job
def link_mean_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the stored speeds per time string and link."""
    stats = compute_link_statistics(read_table(spark, data_dir, "raw_positions"))
    return stats.select("time", "link", "vspeed")


@job
def raw_sink(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the whole topic to a raw store as one batch and return the store's contents."""
    store = Destination.under(resolve_output_folder(spark, out_dir, "raw-sink")).raw
    append_raw(
        messages_to_positions(read_messages_for_parsing(spark, data_dir)),
        store,
        batch_id=0,
    )
    return store.read(spark).select(*POSITION_FIELDS, "event_time", "event_date")


@job
def stats_sink(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the whole topic's statistics to a store as one batch and return its contents."""
    store = Destination.under(resolve_output_folder(spark, out_dir, "stats-sink")).stats
    append_statistics(
        messages_to_positions(read_messages_for_parsing(spark, data_dir)),
        store,
        batch_id=0,
    )
    return store.read(spark).drop("stored_at", "batch_id")
