"""Publish a recorded run to the position topic."""

import uuid
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, from_json

from roadbeat.catalog import job
from roadbeat.functions.times import parse_bound
from roadbeat.operators.partitions import repartition_if_small
from roadbeat.operators.positions import (
    encode,
    get_publishable_positions,
    ticks_to_time_strings,
)
from roadbeat.schemas import NUMBER_FIELDS, RUN_SECONDS, TEXT_FIELDS, TICK_SECONDS
from roadbeat.sources.tables import read_table
from roadbeat.sources.topics import FolderTopic, Topic
from roadbeat.workspace import resolve_output_folder

# Default wall-clock time that jobs assign to tick 0.
DEFAULT_START = "31/01/2024 23:30:00"


def make_send_label(*settings: object) -> str:
    """Return a deterministic idempotency key for the given source and publish settings."""
    return uuid.uuid5(uuid.NAMESPACE_URL, repr(settings)).hex


def publish(
    trajectories: DataFrame,
    topic: Topic,
    start: str | None = None,
    step: int = TICK_SECONDS,
    duration: int = RUN_SECONDS,
    source: str | None = None,
) -> None:
    """Publish one JSON message per on-network vehicle row at each tick, as a single batch.

    Each message's timestamp is ``start`` plus its tick; ``start`` is a timestamp string and
    defaults to now. Rows are sent in tick order within each partition. To publish at the recorded
    rate, use :mod:`roadbeat.streaming.replay`.

    If ``source`` identifies the trajectories, publishing is idempotent for a given ``start`` and
    tick grid, so the call is safe to retry: a folder topic skips the repeated write, and on Kafka
    the messages keep the same ids, which ingestion uses to deduplicate them.
    """
    start_time = parse_bound(start) if start else datetime.now(UTC)
    positions = get_publishable_positions(
        trajectories, step, duration
    ).sortWithinPartitions("time")
    idempotency_key = source and make_send_label(
        source, start_time.timestamp(), step, duration
    )
    timestamped = ticks_to_time_strings(
        positions.withColumn("tick", col("time")), start_time
    )
    topic.publish(encode(timestamped, "tick"), idempotency_key)


def parse_published_positions(messages: DataFrame, *extra_columns: Column) -> DataFrame:
    """Parse messages written by :func:`publish`, reading numeric fields at full precision."""
    fields = [f"{name} STRING" for name in TEXT_FIELDS] + [
        f"{n} DOUBLE" for n in NUMBER_FIELDS
    ]
    parsed = from_json(col("value").cast("string"), ", ".join(fields))
    return messages.withColumn("parsed", parsed).select("parsed.*", *extra_columns)


@job
def publish_positions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: str = DEFAULT_START,
    step: int = TICK_SECONDS,
    duration: int = RUN_SECONDS,
) -> DataFrame:
    """Publish the trajectories to a folder topic and return the parsed messages it contains."""
    topic = FolderTopic(resolve_output_folder(spark, out_dir, "topic"))
    trajectories = repartition_if_small(read_table(spark, data_dir, "trajectories"))
    publish(trajectories, topic, start, step, duration, source=data_dir)
    return parse_published_positions(topic.read(spark))
