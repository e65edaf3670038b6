"""Replay a recorded run to the topic tick by tick, simulating a live feed."""

import math
import uuid
from datetime import UTC, datetime
from itertools import groupby

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    lit,
    unix_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from roadbeat.catalog import job
from roadbeat.functions.payloads import encode_position
from roadbeat.functions.times import parse_bound, parse_time
from roadbeat.operators.positions import (
    get_publishable_positions,
    ticks_to_time_strings,
)
from roadbeat.operators.sequences import slice_index
from roadbeat.plans.feed.publishing import DEFAULT_START, parse_published_positions
from roadbeat.schemas import MESSAGE_SCHEMA, RUN_SECONDS, TICK_SECONDS
from roadbeat.sources.folders import exists, is_complete, glob_paths
from roadbeat.sources.stores import write_partitioned
from roadbeat.sources.tables import create_empty_df, read_table, stream_files
from roadbeat.sources.topics import FolderTopic, Topic
from roadbeat.streaming.batches import drain_and_stop, start_foreach_batch
from roadbeat.workspace import resolve_output_folder

_STAGED_SCHEMA = "tick BIGINT, value BINARY"

# When the batch size depends on the run, the largest possible batch spans this many slot partitions.
# Only a slot that straddles a batch boundary is read twice.
_SLOTS_PER_BATCH = 16


def start_replay(
    trajectories: DataFrame,
    topic: Topic,
    folder: str,
    start: str | None = None,
    *,
    ticks_per_batch: int = 1,
    batches: int | None = None,
    interval: float | None = TICK_SECONDS,
    step: int = TICK_SECONDS,
    duration: int = RUN_SECONDS,
) -> StreamingQuery:
    """Start publishing ``ticks_per_batch`` ticks every ``interval`` seconds; None means no delay.

    If ``batches`` is given, batches are instead sized to split the run into about that many.

    The messages are encoded once and staged under ``folder``, partitioned by time slot, so a batch
    reads only its own slots and publishes them in parallel. The stream itself only triggers the
    batches. Restarting with the same folder resumes from the checkpoint, and raises
    ``ValueError`` if ``start``, the batch size, ``step`` or ``duration`` has changed.
    """
    spark = trajectories.sparkSession
    staging_path = f"{folder}/messages"
    trigger_path = f"{folder}/beats"
    start_time = parse_bound(start) if start else datetime.now(UTC)
    size_setting = f"{ticks_per_batch=}" if batches is None else f"{batches=}"
    _save_or_validate_settings(
        spark,
        f"start={start and start_time} {size_setting} {step=} {duration=}",
        f"{folder}/settings",
    )
    positions = get_publishable_positions(trajectories, step, duration).withColumn(
        "tick", col("time")
    )
    messages = ticks_to_time_strings(positions, start_time).select(
        "tick", encode_position().alias("value")
    )

    slot_seconds = batch_seconds = step * ticks_per_batch
    if batches is not None:
        slot_seconds = step * math.ceil(duration / step / batches / _SLOTS_PER_BATCH)
    ticks = _stage_messages(messages, staging_path, slot_seconds)
    if batches is not None and ticks:
        batch_seconds = step * math.ceil(
            ((max(ticks) - min(ticks)) // step + 1) / batches
        )
    schedule = {
        index: list(batch_ticks)
        for index, batch_ticks in groupby(ticks, lambda tick: tick // batch_seconds)
    }
    first_index = min(schedule, default=0)
    last_index = max(schedule, default=-1)
    if schedule and not is_complete(spark, trigger_path):
        triggers = spark.range(last_index - first_index + 1, numPartitions=1)
        triggers.write.mode("overwrite").option("maxRecordsPerFile", 1).parquet(
            trigger_path
        )

    replay_name = f"replay-{uuid.uuid5(uuid.NAMESPACE_URL, folder).hex}"

    def publish_batch(_: DataFrame, batch_id: int) -> None:
        index = first_index + batch_id
        if index in schedule:
            batch_messages = _read_staged_messages(
                spark, staging_path, slot_seconds, schedule[index]
            )
            topic.publish(
                batch_messages.sortWithinPartitions("tick"),
                label=f"{replay_name}-{index}",
            )

    trigger_stream = stream_files(spark, trigger_path, "id BIGINT", files_per_batch=1)
    return start_foreach_batch(
        trigger_stream, publish_batch, f"{folder}/checkpoint", interval
    )


def _stage_messages(messages: DataFrame, path: str, slot_seconds: int) -> list[int]:
    """Write messages partitioned by slot, unless already staged, and return the sorted ticks."""
    spark = messages.sparkSession
    observation = Observation()
    ticks_agg = collect_set("tick").alias("ticks")
    if is_complete(spark, path) and glob_paths(spark, f"{path}/slot=*"):
        return sorted(
            spark.read.schema(_STAGED_SCHEMA).parquet(path).agg(ticks_agg).first().ticks
        )
    messages_with_slot = messages.observe(observation, ticks_agg).withColumn(
        "slot", slice_index("tick", slot_seconds)
    )
    write_partitioned(messages_with_slot, path, "slot")
    # Spark may drop the observation from a plan that has no rows.
    return (
        sorted(observation.get["ticks"]) if glob_paths(spark, f"{path}/slot=*") else []
    )


def _read_staged_messages(
    spark: SparkSession, path: str, slot_seconds: int, ticks: list[int]
) -> DataFrame:
    """Read the staged messages for a range of consecutive ticks."""
    slots = sorted({tick // slot_seconds for tick in ticks})
    staged_messages = spark.read.schema(_STAGED_SCHEMA).parquet(
        *(f"{path}/slot={slot}" for slot in slots)
    )
    return staged_messages.filter(col("tick").between(min(ticks), max(ticks)))


def _save_or_validate_settings(spark: SparkSession, settings: str, path: str) -> None:
    """Record the settings of a replay, or check them against those that it was begun with."""
    if not is_complete(spark, path):
        spark.range(1, numPartitions=1).select(lit(settings)).write.mode(
            "overwrite"
        ).text(path)
    elif (saved_settings := spark.read.text(path).first().value) != settings:
        raise ValueError(
            f"This replay was begun with {saved_settings}; use a new folder for {settings}."
        )


def replay_in_batches(
    trajectories: DataFrame,
    folder: str,
    start: str,
    batches: int,
    interval: float | None,
) -> DataFrame:
    """Replay a run to a topic folder in about ``batches`` batches and return its messages."""
    spark = trajectories.sparkSession
    topic = FolderTopic(f"{folder}/topic")
    drain_and_stop(
        start_replay(
            trajectories, topic, folder, start, batches=batches, interval=interval
        )
    )
    return (
        topic.read(spark)
        if exists(spark, topic.path)
        else create_empty_df(spark, MESSAGE_SCHEMA)
    )


def build_release_log(messages: DataFrame, start: str) -> DataFrame:
    """Summarize a topic folder per tick, with message and vehicle counts and the batch number."""
    tick = unix_seconds(parse_time("time")) - int(parse_bound(start).timestamp())
    return (
        parse_published_positions(
            messages, FolderTopic.segment_number().alias("batch_no")
        )
        .groupBy("time")
        .agg(
            count("*").alias("messages"),
            count_distinct("name").alias("vehicles"),
            F.max("batch_no").alias("batch_no"),
        )
        .withColumn("tick", tick)
        # The unpartitioned window holds only one row per tick of the run.
        .withColumn("released_so_far", F.sum("messages").over(Window.orderBy("tick")))
        .select("tick", "time", "messages", "vehicles", "released_so_far", "batch_no")
    )


@job
def replay_trajectories(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: str = DEFAULT_START,
    batches: int = 4,
    interval: float | None = None,
) -> DataFrame:
    """Replay the trajectories to a topic in tick order, and log what was published per tick."""
    trajectories = read_table(spark, data_dir, "trajectories")
    folder = resolve_output_folder(spark, out_dir, "replay")
    return build_release_log(
        replay_in_batches(trajectories, folder, start, batches, interval), start
    )
