"""Streaming ingestion of the position topic into the raw and statistics stores."""

from collections.abc import Callable
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    isnull,
    lit,
    struct,
    try_divide,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from roadbeat.catalog import job
from roadbeat.functions.times import parse_bound, period_start, utc_date
from roadbeat.operators.columns import with_event_date
from roadbeat.operators.extremes import extremes_agg_exprs, flatten_extremes
from roadbeat.operators.link_stats import (
    fold_statistics,
    compute_link_statistics,
    merge_statistics,
)
from roadbeat.operators.partitions import repartition_if_small
from roadbeat.operators.positions import decode
from roadbeat.plans.feed.publishing import DEFAULT_START, publish
from roadbeat.plans.reports.time_range import (
    LONG_END,
    LONG_START,
    SHORT_END,
    SHORT_START,
    fail_if_empty,
    in_time_range,
    build_merged_report,
)
from roadbeat.schemas import (
    POSITION_FIELDS,
    RAW_STORE_SCHEMA,
    STATS_STORE_SCHEMA,
    TICK_SECONDS,
)
from roadbeat.sources.folders import exists, is_complete
from roadbeat.sources.parts import (
    list_committed_parts,
    get_last_committed_batch,
    stream_id,
    bind_to_checkpoint,
)
from roadbeat.sources.send_ids import DEDUP_WINDOW_SECONDS, deduplicate_by_send_id
from roadbeat.sources.stores import ParquetStore, Store
from roadbeat.sources.tables import read_table
from roadbeat.sources.topics import FolderTopic, Topic, open_position_topic
from roadbeat.streaming.batches import cached, drain_and_stop, start_foreach_batch
from roadbeat.streaming.compaction import CompactionPolicy, Compactor, StreamProgress
from roadbeat.streaming.counting import (
    MessageCounter,
    ReportCallback,
    log_total,
    start_reporting,
)
from roadbeat.workspace import resolve_output_folder

PREVIEW_ROWS = 20

# The partition directory that Spark uses for rows with a null date.
_NULL_DATE_PARTITION = "event_date=__HIVE_DEFAULT_PARTITION__"

_ARRIVAL_SCHEMA = (
    "batch_start TIMESTAMP, time STRING, link STRING, vcount BIGINT, vspeed DOUBLE, "
    "speed_sum DOUBLE, speed_n BIGINT, batch_date DATE"
)


@dataclass(frozen=True)
class Destination:
    """The raw and statistics stores of an ingest, and the checkpoint that tracks their progress."""

    raw: Store
    stats: Store
    checkpoint: str

    @classmethod
    def under(cls, folder: str) -> "Destination":
        """Create a destination with both Parquet stores and the checkpoint under ``folder``."""
        return cls(
            ParquetStore(f"{folder}/raw", RAW_STORE_SCHEMA, as_they_come=True),
            ParquetStore(f"{folder}/stats", STATS_STORE_SCHEMA),
            f"{folder}/checkpoint",
        )

    @property
    def folders(self) -> list[ParquetStore]:
        """The stores that are backed by Parquet directories."""
        return [
            store for store in (self.raw, self.stats) if isinstance(store, ParquetStore)
        ]

    def read(self, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
        """Read a consistent snapshot of the raw rows and statistics as of the same commit.

        A batch that is in progress, or that failed between its two writes, is excluded from both.
        """
        if len(self.folders) == 2:
            raw_parts, stats_parts = list_committed_parts(
                spark, self.raw.path, self.stats.path
            )
            return self.raw.read_parts(spark, raw_parts), self.stats.read_parts(
                spark, stats_parts
            )
        is_uncommitted = col("batch_id") > get_last_committed_batch(
            spark, self.checkpoint
        )
        is_current_stream = col("stream_id").eqNullSafe(
            stream_id(spark, self.checkpoint) or ""
        )

        def read_committed(store: Store) -> DataFrame:
            df = store.read(spark)
            if "stream_id" in df.columns:
                return df.filter(~(is_current_stream & is_uncommitted))
            return df.filter(~is_uncommitted) if "batch_id" in df.columns else df

        return read_committed(self.raw), read_committed(self.stats)

    def open_day(self, spark: SparkSession) -> date:
        """Return the latest arrival's UTC date. Earlier and null-date partitions are closed."""
        latest_arrival = MessageCounter(spark, self.checkpoint).tally().latest_arrival
        return (
            date.min
            if latest_arrival is None
            else datetime.fromtimestamp(latest_arrival, UTC).date()
        )

    def compactor(
        self, spark: SparkSession, policy: CompactionPolicy = CompactionPolicy()
    ) -> Compactor:
        """Create a compactor for both stores, to be passed to :func:`start_ingest`.

        Each closed day becomes one directory per store, with one statistics row per time and link.
        """
        if len(self.folders) < 2:
            raise ValueError("Only an ingest into two folders can be compacted.")

        def get_progress() -> StreamProgress:
            last_batch_id = get_last_committed_batch(spark, self.checkpoint)
            open_day = self.open_day(spark)
            return StreamProgress(
                last_batch_id,
                lambda partition: partition == _NULL_DATE_PARTITION
                or partition < f"event_date={open_day}",
            )

        return Compactor(
            spark, {self.raw: None, self.stats: fold_statistics}, get_progress, policy
        )


def messages_to_positions(messages: DataFrame) -> DataFrame:
    """Decode each message into a position, with all-null fields if it is not a JSON object.

    ``doc_id`` identifies the message and sorts by arrival, regardless of batch boundaries.
    """
    doc_id = struct("broker_ts", "msg_partition", "msg_offset").alias("doc_id")
    return decode(messages).select(doc_id, *POSITION_FIELDS)


def preview_positions(positions: DataFrame) -> DataFrame:
    """Return the first rows of a batch, for monitoring an ingest."""
    return positions.select(*POSITION_FIELDS).limit(PREVIEW_ROWS)


def append_raw(positions: DataFrame, store: Store, batch_id: int) -> None:
    """Append every position of a batch, unfiltered."""
    raw_df = with_event_date(positions)
    store.append(raw_df.withColumn("stored_at", current_timestamp()), batch_id)


def append_statistics(positions: DataFrame, store: Store, batch_id: int) -> None:
    """Append the link statistics of a batch; a group that spans batches gets a row from each."""
    stats_df = with_event_date(compute_link_statistics(positions))
    store.append(stats_df.withColumn("stored_at", current_timestamp()), batch_id)


def start_ingest(
    messages: DataFrame,
    destination: Destination,
    interval: float | None = None,
    preview: Callable[[DataFrame], None] | None = None,
    *,
    compactor: Compactor | None = None,
    report: ReportCallback = log_total,
    resend_seconds: int = DEDUP_WINDOW_SECONDS,
) -> StreamingQuery:
    """Start appending a stream of messages to both stores, or resume from the checkpoint.

    Each message is written exactly once, and messages with a ``send_id`` are deduplicated within
    ``resend_seconds``. ``preview``, such as ``DataFrame.show``, is called with the first rows of
    each batch, and ``report`` with the total number of positions stored.
    """
    spark = messages.sparkSession
    is_new_checkpoint = not exists(spark, f"{destination.checkpoint}/offsets/[0-9]*")
    if is_new_checkpoint and (
        destination.raw.holds_batches(spark) or destination.stats.holds_batches(spark)
    ):
        raise ValueError(
            f"The stores hold batches that {destination.checkpoint} does not know of. A new checkpoint "
            "would overwrite them; use the one they were written with, or new stores."
        )

    counter = MessageCounter(spark, destination.checkpoint)
    unbound_stores = destination.folders
    # Re-reading three columns of the written batch is cheaper than caching the whole batch.
    should_reread = isinstance(destination.raw, ParquetStore) and not preview

    def write_batch(batch_df: DataFrame, batch_id: int) -> int:
        while unbound_stores:
            bind_to_checkpoint(spark, unbound_stores.pop().path, destination.checkpoint)
        if compactor:
            compactor.note_batch(batch_id)
        cache_context = nullcontext() if should_reread else cached(batch_df)
        with cache_context, counter.counting(
            batch_df, batch_id, "doc_id.broker_ts"
        ) as observed_df:
            if preview:
                preview(preview_positions(batch_df))
            append_raw(observed_df, destination.raw, batch_id)
            positions_df = (
                destination.raw.read_batch(batch_df.sparkSession, batch_id)
                if should_reread
                else batch_df
            )
            append_statistics(positions_df, destination.stats, batch_id)
        return counter.tally().messages

    position_stream = messages_to_positions(
        deduplicate_by_send_id(messages, resend_seconds)
    )
    return start_reporting(
        position_stream, write_batch, destination.checkpoint, interval, report
    )


def ingest(spark: SparkSession, topic: Topic, destination: Destination) -> Destination:
    """Ingest all messages currently available on the topic, then stop."""
    drain_and_stop(start_ingest(topic.subscribe(spark), destination))
    return destination


def compute_daily_totals(
    raw_df: DataFrame, stats_df: DataFrame, open_day: date
) -> DataFrame:
    """Aggregate both stores by day and link, including the statistics row count for closed days."""
    sum_cols = ("vcount", "speed_sum", "speed_n")
    combined_df = raw_df.select(
        "event_date", "link", lit(1).alias("raw_rows")
    ).unionByName(
        stats_df.select("event_date", "link", *sum_cols), allowMissingColumns=True
    )
    is_closed = coalesce(col("event_date") < open_day.isoformat(), lit(True))
    return combined_df.groupBy("event_date", "link").agg(
        is_closed.alias("closed"),
        count("raw_rows").alias("raw_rows"),
        F.sum("vcount").alias("vcount"),
        try_divide(F.sum("speed_sum"), F.sum("speed_n")).alias("vspeed"),
        when(is_closed, count("vcount")).alias("stats_rows"),
    )


def publish_ingest_and_report(
    trajectories: DataFrame,
    topic: Topic,
    destination: Destination,
    start: str,
    first: str,
    last: str,
) -> DataFrame:
    """Publish a run that began at ``start``, ingest it, and report on ``first`` to ``last``.

    The checkpoint path is used as the source ID, so republishing to a folder topic is idempotent.
    """
    spark = trajectories.sparkSession
    for bound in (first, last):
        parse_bound(bound)
    publish(trajectories, topic, start, source=destination.checkpoint)
    return build_merged_report(
        ingest(spark, topic, destination).stats.read(spark), first, last
    )


def append_arrival_batches(messages: DataFrame, folder: str, seconds: int) -> DataFrame:
    """Append the statistics that an ingest with this trigger interval would have written.

    Messages are windowed by broker timestamp, so the result does not depend on processing speed.
    The checkpoint tracks which messages have been counted. A window that was still open during the
    previous run gets additional rows, which are merged with the earlier ones on read.
    """
    batch_start = period_start("broker_ts", seconds).alias("batch_start")
    store = ParquetStore(f"{folder}/stats", _ARRIVAL_SCHEMA, divided_by="batch_date")

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        stats_df = compute_link_statistics(
            decode(batch_df, ("time", "link", "speed")), batch_start
        )
        store.append(
            stats_df.withColumn("batch_date", utc_date("batch_start")), batch_id
        )

    drain_and_stop(start_foreach_batch(messages, append_batch, f"{folder}/checkpoint"))
    return merge_statistics(
        store.read(messages.sparkSession), "batch_start", "time", "link"
    )


@job
def ingest_positions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the topic, and return the stored statistics merged over all batches."""
    destination = Destination.under(resolve_output_folder(spark, out_dir, "ingest"))
    ingest(spark, open_position_topic(data_dir), destination)
    return merge_statistics(destination.stats.read(spark), "time", "link")


@job
def compact_live_stores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = 4,
    every: int = 2,
    grace_seconds: float = 0.0,
) -> DataFrame:
    """Ingest the topic while compacting both stores, and return totals by day and link.

    ``batches`` is the approximate number of micro-batches. Set ``grace_seconds`` if the stores have
    concurrent readers.
    """
    folder = resolve_output_folder(spark, out_dir, "compacted-ingest")
    topic = open_position_topic(data_dir).in_batches(spark, batches, f"{folder}/topic")
    destination = Destination.under(folder)
    with destination.compactor(
        spark, CompactionPolicy(every, grace_seconds=grace_seconds)
    ) as compactor:
        drain_and_stop(
            start_ingest(topic.subscribe(spark), destination, compactor=compactor)
        )
    return compute_daily_totals(*destination.read(spark), destination.open_day(spark))


@job
def trajectories_to_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: str = DEFAULT_START,
    first: str = SHORT_START,
    last: str = SHORT_END,
) -> DataFrame:
    """Run the pipeline end to end: publish trajectories, ingest them, and report on a time range."""
    folder = resolve_output_folder(spark, out_dir, "end-to-end")
    trajectories = repartition_if_small(read_table(spark, data_dir, "trajectories"))
    topic = FolderTopic(f"{folder}/topic")
    return publish_ingest_and_report(
        trajectories, topic, Destination.under(folder), start, first, last
    )


@job
def continue_stats_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: str = LONG_START,
    end: str = LONG_END,
) -> DataFrame:
    """Ingest the topic into a copy of a legacy statistics store, and report on old and new rows."""
    folder = resolve_output_folder(spark, out_dir, "continued")
    store = ParquetStore(f"{folder}/stats", STATS_STORE_SCHEMA)
    # Legacy rows keep their original schema, so they go in the null-date partition.
    legacy_path = f"{store.batch_folder(-1)}/{_NULL_DATE_PARTITION}"
    if not is_complete(spark, legacy_path):
        read_table(spark, data_dir, "link_stats").write.mode("overwrite").parquet(
            legacy_path
        )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_statistics(batch_df, store, batch_id)

    position_stream = decode(
        open_position_topic(data_dir).subscribe(spark), ("time", "link", "speed")
    )
    drain_and_stop(
        start_foreach_batch(position_stream, append_batch, f"{folder}/checkpoint")
    )

    is_legacy = isnull("speed_n")
    vehicle_count = col("vcount")
    mean_speed = col("vspeed")
    speed_sum = when(is_legacy, mean_speed * vehicle_count).otherwise(col("speed_sum"))
    weight = coalesce("speed_n", when(mean_speed.isNotNull(), vehicle_count))
    grouped = in_time_range(store.read(spark), start, end).groupBy("event_time", "link")
    merged_df = grouped.agg(
        F.sum(vehicle_count).alias("vcount"),
        try_divide(F.sum(speed_sum), F.sum(weight)).alias("vspeed"),
        F.sum(when(is_legacy, vehicle_count).otherwise(0)).alias("old"),
    )
    count_exprs = F.sum("old").alias("old_positions"), F.sum(
        vehicle_count - col("old")
    ).alias("new_positions")
    report = fail_if_empty(
        merged_df.agg(*extremes_agg_exprs(merged_df), *count_exprs), "candidates"
    )
    return report.select(*flatten_extremes(), "old_positions", "new_positions")


@job
def micro_batch_link_stats(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seconds: int = TICK_SECONDS,
) -> DataFrame:
    """Store link statistics per arrival window (default 5s), showing how batches split groups."""
    folder = resolve_output_folder(spark, out_dir, f"arrivals-per-{seconds}s")
    return append_arrival_batches(
        open_position_topic(data_dir).subscribe(spark), folder, seconds
    )
