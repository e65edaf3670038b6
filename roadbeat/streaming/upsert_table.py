"""A keyed Parquet table that a streaming query upserts into in micro-batches."""

import re
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from roadbeat.sources.folders import glob_paths, remove_temp_folder
from roadbeat.sources.parts import prune_partitions
from roadbeat.sources.stores import write_partitioned
from roadbeat.sources.tables import create_empty_df
from roadbeat.streaming.batches import BatchHandler, drain_and_stop, start_foreach_batch

_FOLDER = re.compile(
    r"kind=(?P<kind>\w+)/batch_id=(?P<batch_id>-?\d+)/(?P<entry>[^/]+)$"
)
_CHANGES, _SNAPSHOT = "changes", "snapshot"


class _Part(NamedTuple):
    """The output of one write to one partition. A snapshot sorts after the changes it includes."""

    batch_id: int
    kind: str
    division: str


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table: batches write only changed rows, reads return the latest row per key.

    Each batch is written to its own folder and is visible only once committed, so retries are
    idempotent. ``divided_by`` is a time partition column determined by the key; filters on it
    prune partitions. Every ``snapshot_every`` batches, the changed partitions are compacted into
    a snapshot. Reads start from each partition's latest snapshot and skip earlier changes.

    Files superseded by a snapshot are deleted at the next one, which bounds the folder count and
    gives running queries one snapshot interval to finish. Folders from earlier runs are retained.
    """

    path: str
    schema: str
    keys: tuple[str, ...]
    divided_by: str | None = None
    snapshot_every: int = 12
    _written: set[tuple[int, str]] = field(
        default_factory=set, init=False, compare=False
    )

    def upsert(
        self, df: DataFrame, batch_id: int, remove: DataFrame | None = None
    ) -> None:
        """Delete the keys in ``remove``, then insert or replace the rows in ``df``."""
        spark = df.sparkSession
        empty_df = create_empty_df(spark, self.schema)
        changes = (
            df.select(*empty_df.columns)
            .to(empty_df.schema)
            .withColumn("present", lit(True))
        )
        if remove is not None:
            tombstones = remove.select(*self._identity).withColumn(
                "present", lit(False)
            )
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        if batch_id > 0 and batch_id % self.snapshot_every == 0:
            self._take_snapshot(spark, before=batch_id)
        self._write(changes, _CHANGES, batch_id)

    def read(
        self,
        spark: SparkSession,
        before: int | None = None,
        within: Column | None = None,
    ) -> DataFrame:
        """Read the current table, or its state prior to batch ``before``.

        ``within`` is an optional predicate on ``divided_by``, used for partition pruning.
        """
        empty_df, parts = create_empty_df(spark, self.schema), self._live_parts(
            spark, before
        )
        if within is not None:
            partitions = prune_partitions(
                spark, self.schema, (part.division for part in parts), within
            )
            parts = [part for part in parts if part.division in partitions]
        if not parts:
            return empty_df
        return self._newest(spark, parts).filter("present").select(*empty_df.columns)

    def is_started(self, spark: SparkSession) -> bool:
        """Return whether any batch has been committed."""
        return bool(self._parts(spark, "_SUCCESS"))

    @property
    def _identity(self) -> list[str]:
        return [*self.keys, *([self.divided_by] if self.divided_by else [])]

    def _folder(self, batch_id: int, kind: str, partition: str = "") -> str:
        return f"{self.path}/kind={kind}/batch_id={batch_id}/{partition}"

    def _write(self, df: DataFrame, kind: str, batch_id: int) -> None:
        folder = self._folder(batch_id, kind)
        if self.divided_by:
            write_partitioned(df, folder, self.divided_by)
        else:
            df.write.mode("overwrite").parquet(folder)
        self._written.add((batch_id, kind))

    def _take_snapshot(self, spark: SparkSession, before: int) -> None:
        parts = self._live_parts(spark, before)
        self._delete_replaced(spark, parts, before)
        changed_partitions = {part.division for part in parts if part.kind == _CHANGES}
        if changed_partitions:
            latest_df = self._newest(
                spark, [part for part in parts if part.division in changed_partitions]
            )
            # Retain new tombstones for one snapshot so that emptied partitions get a snapshot too.
            snapshot_df = latest_df.filter(col("present") | (col("kind") == _CHANGES))
            self._write(snapshot_df.drop("kind", "batch_id"), _SNAPSHOT, before - 1)

    def _delete_replaced(
        self, spark: SparkSession, live_parts: list[_Part], before: int
    ) -> None:
        tracked_writes = {write for write in self._written if write[0] < before}
        for write in tracked_writes - {part[:2] for part in live_parts}:
            remove_temp_folder(spark, self._folder(*write))
            self._written.remove(write)
        if self.divided_by:
            for part in set(self._parts(spark, f"{self.divided_by}=*")).difference(
                live_parts
            ):
                if part[:2] in tracked_writes:
                    remove_temp_folder(spark, self._folder(*part))

    def _parts(self, spark: SparkSession, pattern: str) -> list[_Part]:
        paths = glob_paths(spark, f"{self.path}/kind=*/batch_id=*/{pattern}")
        matches = map(_FOLDER.search, paths)
        return sorted(_Part(int(m["batch_id"]), m["kind"], m["entry"]) for m in matches)

    def _live_parts(self, spark: SparkSession, before: int | None) -> list[_Part]:
        """Return the committed parts of each partition, from its latest snapshot onward."""
        parts = [part._replace(division="") for part in self._parts(spark, "_SUCCESS")]
        committed = {
            part[:2] for part in parts if before is None or part.batch_id < before
        }
        by_partition: dict[str, list[_Part]] = {}
        for part in (
            self._parts(spark, f"{self.divided_by}=*") if self.divided_by else parts
        ):
            if part[:2] in committed:
                earlier = (
                    []
                    if part.kind == _SNAPSHOT
                    else by_partition.get(part.division, [])
                )
                by_partition[part.division] = [*earlier, part]
        return [
            part
            for partition_parts in by_partition.values()
            for part in partition_parts
        ]

    def _newest(self, spark: SparkSession, parts: list[_Part]) -> DataFrame:
        """Return the latest version of each key in ``parts``, including tombstones."""
        folders = [self._folder(*part) for part in parts]
        reader = spark.read.schema(
            f"{self.schema}, present BOOLEAN, kind STRING, batch_id BIGINT"
        )
        versions = reader.option("basePath", self.path).parquet(*folders)
        if len({part[:2] for part in parts}) == 1:
            return versions
        value_columns = [
            name for name in versions.columns if name not in self._identity
        ]
        latest_row = max_by(struct(*value_columns), struct("batch_id", "present"))
        latest_df = versions.groupBy(*self._identity).agg(latest_row.alias("_row"))
        return latest_df.select(*self._identity, "_row.*")


@dataclass(frozen=True)
class LiveTable:
    """A running streaming query and the table it maintains."""

    spark: SparkSession
    query: StreamingQuery
    table: UpsertTable

    def current(self) -> DataFrame:
        """Return the table as of the last committed batch, without its internal columns."""
        df = self.table.read(self.spark).drop("_speed_sum", "_speed_n")
        return df.drop(self.table.divided_by) if self.table.divided_by else df

    def final(self) -> DataFrame:
        """Process all available input, stop the query, and return the table."""
        drain_and_stop(self.query)
        return self.current()


def start_live_table(
    stream: DataFrame,
    table: UpsertTable,
    handler: BatchHandler,
    folder: str,
    interval: float | None,
) -> LiveTable:
    """Start a query that updates ``table`` through ``handler``, checkpointing under ``folder``."""
    query = start_foreach_batch(stream, handler, f"{folder}/checkpoint", interval)
    return LiveTable(stream.sparkSession, query, table)
