"""Helpers for checkpointed micro-batch processing."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

BatchHandler = Callable[[DataFrame, int], None]

_MAX_LISTED_PERIODS = 1000


def start_foreach_batch(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    interval_seconds: float | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``handler`` per micro-batch. Aggregations emit only updated rows.

    With ``interval_seconds``, the query runs until stopped. Otherwise it processes the available
    data and terminates. After a failure, the last batch is retried with the same batch ID.
    """
    trigger = (
        {"processingTime": f"{interval_seconds} seconds"}
        if interval_seconds
        else {"availableNow": True}
    )
    return (
        stream.writeStream.outputMode("update")
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start(queryName=query_name)
    )


def drain_and_stop(query: StreamingQuery) -> None:
    """Wait until a query has processed all available input, then stop it."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame that a batch reuses, and unpersist it on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def build_period_filter(rows: DataFrame, period_col: str) -> Column:
    """Build a partition pruning filter for the days or hours present in ``rows``.

    If there are too many to list, fall back to the range from the earliest to the latest.
    """
    periods_df = rows.select(period_col).distinct()
    periods = [
        row[period_col] for row in periods_df.limit(_MAX_LISTED_PERIODS + 1).collect()
    ]
    if len(periods) <= _MAX_LISTED_PERIODS:
        return col(period_col).isin(periods)
    return col(period_col).between(
        *periods_df.agg(F.min(period_col), F.max(period_col)).first()
    )
