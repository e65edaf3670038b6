"""Consumer groups: committed offsets shared by batch and streaming consumers, one at a time."""

import uuid
from collections import Counter
from collections.abc import Callable
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from roadbeat.functions.payloads import is_json, decode_payload
from roadbeat.sources.folders import exists, move_folder, remove_temp_folder
from roadbeat.sources.offsets import (
    Offsets,
    OffsetRange,
    before,
    collect_offset_ranges,
    offset_ranges_from_footers,
    offset_ranges_from_rows,
    resolve_start_offsets,
)
from roadbeat.sources.parts import select_current_parts, list_parts
from roadbeat.sources.progress import ProgressLog
from roadbeat.sources.stores import ParquetStore
from roadbeat.sources.tables import create_empty_df
from roadbeat.sources.topics import Topic
from roadbeat.streaming.compaction import CompactionPolicy, Compactor, StreamProgress
from roadbeat.streaming.counting import ReportCallback, log_total, start_reporting

DEFAULT_GROUP = "my-group"

_FILE_SCHEMA = "msg_offset BIGINT, broker_ts TIMESTAMP, value BINARY, valid BOOLEAN"
_DELIVERY_SCHEMA = f"{_FILE_SCHEMA}, msg_partition BIGINT"


class CommitConflictError(RuntimeError):
    """Another consumer in the group has committed since this one read its starting offsets."""


@dataclass(frozen=True)
class Commit:
    """The persisted state of a consumer group.

    ``offsets`` holds the next offsets to deliver, ``received`` the cumulative message counts, and
    ``starts`` the starting offsets of the latest consumer; all are keyed by partition. For a
    streaming consumer, ``stream`` names its checkpoint and ``batch_id`` is its last delivered batch.
    """

    number: int = -1
    deliveries: int = 0
    offsets: dict[int, int] = field(default_factory=dict)
    received: dict[int, int] = field(default_factory=dict)
    starts: dict[int, int] = field(default_factory=dict)
    stream: str | None = None
    batch_id: int = -1

    @property
    def total(self) -> int:
        """Total number of messages received across all partitions."""
        return sum(self.received.values())

    def after(self, offset_ranges: dict[int, OffsetRange]) -> "Commit":
        """Return a copy with the offsets and counts advanced by one delivery."""
        offsets = dict(self.offsets)
        received = Counter(self.received)
        for partition, offset_range in offset_ranges.items():
            offsets[partition] = max(
                offset_range.end, offsets.get(partition, offset_range.end)
            )
            received[partition] += offset_range.messages
        progress = {"offsets": offsets, "received": dict(received)}
        return replace(self, deliveries=self.deliveries + 1, **progress)


def group_positions(commits: DataFrame) -> DataFrame:
    """Return the most recently committed offset per group and partition, even after a rewind."""
    latest_commit = F.max(struct("committed_at", "next_offset"))
    return commits.groupBy("group_id", "msg_partition").agg(
        latest_commit["next_offset"].alias("committed_offset")
    )


class ConsumerGroup:
    """A named consumer group that stores its commit log and delivered messages under ``folder``.

    Messages are written first and only count as delivered once committed, so neither batch nor
    streaming consumers duplicate or skip messages after a crash. A consumer that finds another
    consumer's commit in the log raises :class:`CommitConflictError`. This check is not a lock:
    two consumers must not commit simultaneously.
    """

    def __init__(self, spark: SparkSession, topic: Topic, name: str, folder: str):
        self._spark = spark
        self._topic = topic
        self._name = name
        self._folder = f"{folder}/{uuid.uuid5(uuid.NAMESPACE_URL, name).hex}"
        self._log = ProgressLog(spark, f"{self._folder}/commits")
        self._store = ParquetStore(
            f"{self._folder}/messages", _DELIVERY_SCHEMA, "msg_partition"
        )

    def position(self) -> Commit:
        """Return the group's latest commit."""
        record = self._log.latest() or {}
        for name in {"offsets", "received", "starts"} & record.keys():
            record[name] = {
                int(partition): value for partition, value in record[name].items()
            }
        return Commit(**record)

    def adopt(self, commits: DataFrame) -> None:
        """Initialize offsets from an external commits table, unless the group already has a commit.

        A partition starts at its earliest offset if its commit is missing or out of range. If the
        topic cannot report its offset ranges, its partition and offset columns are scanned once.
        """
        if self.position().number >= 0:
            return
        offsets_df = group_positions(commits.filter(col("group_id") == self._name))
        offsets = dict(
            offsets_df.select("msg_partition", "committed_offset").dropna().collect()
        )
        if (offset_ranges := self._topic.spans(self._spark)) is None:
            offset_ranges = collect_offset_ranges(
                offset_ranges_from_rows(self._topic.read(self._spark))
            )
        self.seek(resolve_start_offsets(offsets, offset_ranges))

    def seek(self, offsets: Offsets) -> None:
        """Set the group's offsets for the given partitions, to skip or replay messages."""
        last_commit = self.position()
        self._commit(
            last_commit, offsets={**last_commit.offsets, **offsets}, stream=None
        )

    def unread(self) -> DataFrame:
        """Return the unread messages without committing offsets."""
        return self._topic.read(self._spark, self._starts(self.position()))

    def consume(self, ends: Offsets | None = None) -> DataFrame:
        """Deliver all unread messages, or those before ``ends``, and return them.

        The ``valid`` column indicates whether a message's ``value`` is a single JSON value.
        """
        last_commit = self.position()
        start_offsets = self._starts(last_commit)
        if not (
            offset_ranges := self._write(
                _filter_before_offsets(
                    self._topic.read(self._spark, start_offsets), ends
                ),
                last_commit,
            )
        ):
            return create_empty_df(self._spark, _DELIVERY_SCHEMA)
        first_offsets = {
            partition: offset_range.first
            for partition, offset_range in offset_ranges.items()
        }
        self._commit(
            last_commit.after(offset_ranges),
            starts=first_offsets | start_offsets,
            stream=None,
        )
        return self._store.read_batch(self._spark, last_commit.deliveries)

    def follow(
        self,
        interval: float | None = None,
        ends: Offsets | None = None,
        on_delivery: Callable[[DataFrame], None] | None = None,
        report: ReportCallback = log_total,
        compactor: Compactor | None = None,
    ) -> StreamingQuery:
        """Start a streaming query that delivers unread messages, and ``report`` the running total.

        The query resumes from the previous stream's checkpoint if nothing was committed in between.
        Otherwise, or if ``ends`` is given, it uses a new checkpoint starting at the group's offsets.
        ``on_delivery`` is called before each batch commits, so it may see a replay after a crash.
        """
        last_commit = self.position()
        if ends is not None or not (last_commit.stream or "").startswith("open"):
            stream_name = f"{'open' if ends is None else 'bounded'}-{uuid.uuid4().hex}"
            last_commit = self._commit(
                last_commit,
                starts=self._starts(last_commit),
                stream=stream_name,
                batch_id=-1,
            )
        unread_df = _filter_before_offsets(
            self._topic.subscribe(self._spark, last_commit.starts), ends
        )

        def deliver_batch(batch_df: DataFrame, batch_id: int) -> int:
            nonlocal last_commit
            # Spark may replay a batch that the group committed just before a crash; skip it.
            if batch_id > last_commit.batch_id and (
                offset_ranges := self._write(batch_df, last_commit)
            ):
                if compactor:
                    compactor.note_batch(last_commit.deliveries)
                if on_delivery:
                    on_delivery(
                        self._store.read_batch(self._spark, last_commit.deliveries)
                    )
                last_commit = self._commit(
                    last_commit.after(offset_ranges), batch_id=batch_id
                )
            return last_commit.total

        checkpoint = f"{self._folder}/streams/{last_commit.stream}"
        return start_reporting(unread_df, deliver_batch, checkpoint, interval, report)

    def delivered(self) -> DataFrame:
        """Return all messages the group has delivered, with the delivery number as ``batch_id``."""
        last_batch_id = self.position().deliveries - 1
        parts = select_current_parts(
            list_parts(self._spark, self._store.path), last_batch_id
        )
        return self._store.read_parts(self._spark, parts)

    def compactor(self, policy: CompactionPolicy = CompactionPolicy()) -> Compactor:
        """Create a compactor for the delivered messages, to be passed to :meth:`follow`."""

        def get_progress() -> StreamProgress:
            return StreamProgress(self.position().deliveries - 1)

        return Compactor(self._spark, {self._store: None}, get_progress, policy)

    def _starts(self, last_commit: Commit) -> dict[int, int]:
        offset_ranges = self._topic.spans(self._spark)
        return (
            last_commit.offsets
            if offset_ranges is None
            else resolve_start_offsets(last_commit.offsets, offset_ranges)
        )

    def _write(
        self, messages: DataFrame, last_commit: Commit
    ) -> dict[int, OffsetRange]:
        """Write the next delivery, and return its offset ranges from the Parquet footers."""
        spark = self._spark
        staging_dir = f"{self._folder}/pending-{uuid.uuid4().hex}"
        is_valid = is_json(decode_payload(col("value"))).alias("valid")
        delivery_df = messages.select(
            "msg_offset", "broker_ts", "value", is_valid, "msg_partition"
        )
        try:
            self._store.write_regrouped(delivery_df, staging_dir)
            offset_ranges = collect_offset_ranges(
                offset_ranges_from_footers(
                    spark, staging_dir, _FILE_SCHEMA, "msg_partition"
                )
            )
            if offset_ranges:
                self._require_turn(last_commit)
                if exists(
                    spark, batch_dir := self._store.batch_folder(last_commit.deliveries)
                ):
                    move_folder(
                        spark,
                        batch_dir,
                        f"{self._folder}/uncommitted/{uuid.uuid4().hex}",
                    )
                move_folder(spark, staging_dir, batch_dir)
            return offset_ranges
        finally:
            remove_temp_folder(spark, staging_dir)

    def _require_turn(self, last_commit: Commit) -> None:
        if self.position().number != last_commit.number:
            raise CommitConflictError(
                f"Another consumer has taken over the group {self._name!r}."
            )

    def _commit(self, last_commit: Commit, **changes: object) -> Commit:
        self._require_turn(last_commit)
        commit = replace(last_commit, number=last_commit.number + 1, **changes)
        self._log.add(asdict(commit))
        return commit


def _filter_before_offsets(messages: DataFrame, ends: Offsets | None) -> DataFrame:
    non_null_df = messages.dropna(subset=["msg_partition", "msg_offset"])
    return non_null_df if ends is None else non_null_df.filter(before(ends))
