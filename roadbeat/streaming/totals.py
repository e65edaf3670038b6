"""Running totals stored in a table instead of Spark's state store.

A late row may change any past total, so no state could ever be evicted. Instead, past totals stay
in storage, and a batch reads only the hourly partitions that it updates.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import unix_seconds

from roadbeat.operators.joins import null_safe_join
from roadbeat.operators.sequences import slice_index
from roadbeat.streaming.batches import cached, build_period_filter
from roadbeat.streaming.upsert_table import UpsertTable


def hour_of(timestamp_col: str) -> Column:
    """Return a timestamp's hour index since the Unix epoch, aliased as ``hour``."""
    return slice_index(unix_seconds(timestamp_col)).alias("hour")


@contextmanager
def added_to(
    table: UpsertTable,
    arrived: DataFrame,
    batch_id: int,
    combine: Mapping[str, Callable[[str], Column]],
) -> Iterator[DataFrame]:
    """Yield a batch's totals merged with the stored totals for the same table keys.

    The table is read as it was before the batch, so retrying a batch does not double count.
    """
    key_cols = [*table.keys, table.divided_by]
    with cached(arrived.select(*key_cols, *combine)) as batch_totals:
        partition_filter = build_period_filter(batch_totals, table.divided_by)
        stored_totals = table.read(
            batch_totals.sparkSession, before=batch_id, within=partition_filter
        ).select(*batch_totals.columns)
        partial_totals = null_safe_join(
            stored_totals, batch_totals.select(*key_cols), key_cols, "left_semi"
        ).union(batch_totals)
        yield partial_totals.groupBy(*key_cols).agg(
            *(agg_func(name).alias(name) for name, agg_func in combine.items())
        )
