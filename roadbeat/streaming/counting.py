"""Running count of the messages received by a stream.

Rows are counted with an ``Observation`` on an existing action, so no extra Spark job is needed. The
count is persisted before its batch commits, because listeners are only notified afterwards and
would lose it in a crash. The listener just reports the total once the batch has committed.
"""

import logging
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, unix_seconds
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

from roadbeat.sources.progress import ProgressLog
from roadbeat.streaming.batches import start_foreach_batch

ReportCallback = Callable[[int], None]

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MessageCount:
    """Cumulative message count as of a batch, with ``latest_arrival`` in Unix seconds."""

    number: int = -1
    batch_id: int = -1
    messages: int = 0
    latest_arrival: int | None = None


class MessageCounter:
    """Persists a stream's message count in its checkpoint directory, so both share a lifetime."""

    def __init__(self, spark: SparkSession, checkpoint: str):
        self._log = ProgressLog(spark, f"{checkpoint}/tally")

    def tally(self) -> MessageCount:
        """Return the cumulative count across all runs."""
        return MessageCount(**self._log.latest() or {})

    @contextmanager
    def counting(
        self, batch_df: DataFrame, batch_id: int, arrival_col: str = "broker_ts"
    ) -> Iterator[DataFrame]:
        """Yield the observed batch, which one action must read in full, then update the count.

        The count is unchanged if the block raises or if the batch is a replay.
        """
        observation = Observation()
        metrics = count("*").alias("messages"), F.max(unix_seconds(arrival_col)).alias(
            "latest"
        )
        yield batch_df.observe(observation, *metrics)
        if batch_id > (previous := self.tally()).batch_id:
            arrival_times = {previous.latest_arrival, observation.get["latest"]} - {
                None
            }
            total = previous.messages + observation.get["messages"]
            latest = max(arrival_times, default=None)
            self._log.add(
                asdict(MessageCount(previous.number + 1, batch_id, total, latest))
            )


class _CommitListener(StreamingQueryListener):
    """Reports one query's running total after each commit, and unregisters when it terminates."""

    def __init__(self, spark: SparkSession, report: ReportCallback):
        self.name = f"counted-{uuid.uuid4().hex}"
        self.totals = {}
        self._streams = spark.streams
        self._report = report
        self._run_id = None

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        if event.name == self.name:
            self._run_id = event.runId

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        if event.progress.name == self.name and event.progress.batchId in self.totals:
            self._report(self.totals.pop(event.progress.batchId))

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if event.runId == self._run_id:
            self._streams.removeListener(self)


def log_total(total: int) -> None:
    """Log the running message total."""
    _log.info("Received %d messages in all.", total)


def start_reporting(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], int],
    checkpoint: str,
    interval: float | None = None,
    report: ReportCallback = log_total,
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch, and ``report`` its result after the commit.

    ``report`` is called from another thread and may lag slightly behind the query.
    """
    spark = stream_df.sparkSession
    listener = _CommitListener(spark, report)

    def record_total(batch_df: DataFrame, batch_id: int) -> None:
        listener.totals[batch_id] = process_batch(batch_df, batch_id)

    spark.streams.addListener(listener)
    try:
        return start_foreach_batch(
            stream_df, record_total, checkpoint, interval, listener.name
        )
    except Exception:
        spark.streams.removeListener(listener)
        raise


def start_counting(
    messages: DataFrame,
    checkpoint: str,
    interval: float | None = None,
    report: ReportCallback = log_total,
) -> StreamingQuery:
    """Start a query that only counts messages, resuming from the checkpoint."""
    counter = MessageCounter(messages.sparkSession, checkpoint)

    def count_batch(batch_df: DataFrame, batch_id: int) -> int:
        with counter.counting(batch_df, batch_id) as observed_df:
            observed_df.write.format("noop").mode("append").save()
        return counter.tally().messages

    return start_reporting(
        messages.select("broker_ts"), count_batch, checkpoint, interval, report
    )
