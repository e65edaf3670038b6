"""Streaming-only pipeline stages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit

from roadbeat.catalog import job
from roadbeat.operators.link_stats import merge_statistics
from roadbeat.plans.feed.publishing import DEFAULT_START, parse_published_positions
from roadbeat.schemas import MESSAGE_SCHEMA
from roadbeat.sources.tables import read_table
from roadbeat.sources.topics import Topic, open_position_topic
from roadbeat.streaming.batches import drain_and_stop, start_foreach_batch
from roadbeat.streaming.ingest import (
    Destination,
    append_statistics,
    ingest,
    messages_to_positions,
)
from roadbeat.streaming.replay import replay_in_batches
from roadbeat.workspace import resolve_output_folder


def archive_topic(spark: SparkSession, topic: Topic, folder: str) -> DataFrame:
    """Archive new messages since the checkpoint in ``folder`` and return the full archive."""
    writer = (
        topic.subscribe(spark).writeStream.format("parquet").trigger(availableNow=True)
    )
    drain_and_stop(
        writer.option("checkpointLocation", f"{folder}/checkpoint").start(
            f"{folder}/messages"
        )
    )
    return spark.read.schema(MESSAGE_SCHEMA).parquet(f"{folder}/messages")


@job
def topic_subscribe(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Consume the topic from its earliest offset and return message metadata and payload sizes."""
    folder = resolve_output_folder(spark, out_dir, "archive")
    messages = archive_topic(spark, open_position_topic(data_dir), folder)
    return messages.withColumn("payload_bytes", length("value")).drop("value")


@job
def stream_resume(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Resume from the checkpoint in ``out_dir`` and report read progress per partition."""
    folder = resolve_output_folder(spark, out_dir, "archive")
    messages = archive_topic(spark, open_position_topic(data_dir), folder)
    return messages.groupBy("msg_partition").agg(
        count("*").alias("messages_read"),
        (F.max("msg_offset") + 1).alias("next_offset"),
    )


@job
def stream_replay(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: str = DEFAULT_START,
    batches: int = 4,
    interval: float | None = None,
) -> DataFrame:
    """Replay the trajectories in batches and return the published positions."""
    trajectories = read_table(spark, data_dir, "trajectories")
    folder = resolve_output_folder(spark, out_dir, "replay")
    return parse_published_positions(
        replay_in_batches(trajectories, folder, start, batches, interval)
    )


@job
def stream_batch_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the topic into the statistics store only; return its rows merged across batches."""
    destination = Destination.under(
        resolve_output_folder(spark, out_dir, "batch-stats")
    )

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        append_statistics(batch, destination.stats, batch_id)

    positions = messages_to_positions(open_position_topic(data_dir).subscribe(spark))
    drain_and_stop(start_foreach_batch(positions, append_batch, destination.checkpoint))
    return merge_statistics(destination.stats.read(spark), "time", "link")


@job
def stream_fanout(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the topic into the raw and statistics stores; return each store's daily position count."""
    destination = Destination.under(resolve_output_folder(spark, out_dir, "ingest"))
    raw, stats = ingest(spark, open_position_topic(data_dir), destination).read(spark)
    raw = raw.select("event_date", lit(1).alias("raw_rows"))
    stats = stats.select("event_date", col("vcount").alias("counted_rows"))
    return (
        raw.unionByName(stats, allowMissingColumns=True)
        .groupBy("event_date")
        .agg(*(F.sum(name).alias(name) for name in ("raw_rows", "counted_rows")))
    )
