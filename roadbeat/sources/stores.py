"""Append-only stores for streams, and plain Parquet tables for batch jobs."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    concat,
    left,
    lit,
    regexp_replace,
    sha2,
    struct,
    to_json,
    when,
)

from roadbeat.functions.times import HOUR, MINUTE, period_start
from roadbeat.session import setting
from roadbeat.sources.folders import exists
from roadbeat.sources.parts import Part, list_committed_parts, prune_partitions
from roadbeat.sources.tables import create_empty_df

ROW_GROUP_BYTES = 16 * 1024**2

_MAX_OPEN_FILES = 8
# Rows of a clustered table are sorted by link within time buckets of this length.
_CLUSTER_SECONDS = 15 * MINUTE
# MongoDB connector options to upsert documents by ID.
_UPSERT_OPTIONS = {
    "operationType": "replace",
    "idFieldList": "_id",
    "upsertDocument": "true",
}
_KEY_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


class Store(Protocol):
    """A sink that a stream appends its micro-batches to."""

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append one micro-batch, creating the store if it does not exist."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows stored so far."""

    def holds_batches(self, spark: SparkSession) -> bool:
        """Return whether the store depends on the batch IDs of an earlier stream."""


@dataclass(frozen=True)
class ParquetStore:
    """A store partitioned by micro-batch and time. A retried batch overwrites its own output.

    Batches are rebalanced into a small number of files. With ``as_they_come``, each task writes
    its own rows instead, which avoids a shuffle and leaves merging small files to compaction.
    """

    path: str
    schema: str
    divided_by: str = "event_date"
    as_they_come: bool = False

    def append(self, rows: DataFrame, batch_id: int) -> None:
        if self.as_they_come:
            write_unsorted(rows, self.batch_folder(batch_id), self.divided_by)
        else:
            self.write_regrouped(rows, self.batch_folder(batch_id))

    def read(self, spark: SparkSession) -> DataFrame:
        [parts] = list_committed_parts(spark, self.path)
        return self.read_parts(spark, parts)

    def holds_batches(self, spark: SparkSession) -> bool:
        return exists(spark, f"{self.path}/batch_id=*")

    def read_within(self, spark: SparkSession, partition_filter: Column) -> DataFrame:
        """Read only the partitions that match a filter on the ``divided_by`` column."""
        [parts] = list_committed_parts(spark, self.path)
        partitions = prune_partitions(
            spark, self.schema, (part.division for part in parts), partition_filter
        )
        return self.read_parts(
            spark, [part for part in parts if part.division in partitions]
        )

    def batch_folder(self, batch_id: int) -> str:
        """Return the output folder for a batch."""
        return f"{self.path}/batch_id={batch_id}"

    def write_regrouped(self, rows: DataFrame, folder: str) -> None:
        """Write rows of this store to a folder, rebalanced into a few files per partition."""
        if self.divided_by == "event_date":
            write_clustered(rows, folder)
        else:
            write_partitioned(rows, folder, self.divided_by)

    def read_batch(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Read a batch that was just appended, without listing other batches."""
        return spark.read.schema(self.schema).parquet(self.batch_folder(batch_id))

    def read_parts(self, spark: SparkSession, parts: Sequence[Part]) -> DataFrame:
        """Read the given parts, setting each row's ``batch_id`` to its part's last batch."""
        if not parts:
            return create_empty_df(spark, f"{self.schema}, batch_id BIGINT")
        reader = spark.read.schema(f"{self.schema}, batch_id STRING").option(
            "basePath", self.path
        )
        last_batch_id = regexp_replace("batch_id", r"^-?\d+-", "").cast("long")
        return reader.parquet(*(part.path for part in parts)).withColumn(
            "batch_id", last_batch_id
        )


@dataclass(frozen=True)
class ConnectorStore:
    """A document store behind a Spark connector. Upserts make batch retries idempotent.

    ``key`` uniquely identifies a row within a batch. It defaults to ``doc_id`` for positions, and
    otherwise to the time and link of a statistics row. Formats that cannot upsert by ID write
    duplicates on retry.
    """

    format: str
    options: Mapping[str, str]
    key: tuple[str, ...] = ()

    def append(self, rows: DataFrame, batch_id: int) -> None:
        # Spark sets the query ID while processing a batch. It is stable for a given checkpoint.
        stream_id = rows.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        writer = self.documents(rows, stream_id or "", batch_id).write.format(
            self.format
        )
        writer.options(**self.write_options()).mode("append").save()

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.format(self.format).options(**self.options).load()

    def holds_batches(self, spark: SparkSession) -> bool:
        return False

    def write_options(self) -> dict[str, str]:
        """Return the connector options for writing."""
        return {**_UPSERT_OPTIONS, **self.options}

    def documents(self, rows: DataFrame, stream_id: str, batch_id: int) -> DataFrame:
        """Add ``stream_id``, ``batch_id`` and an ``_id`` derived from both and the row key.

        The stream ID is included because batch IDs restart at 0 with a new checkpoint, and a new
        stream must not overwrite the documents of an earlier one.
        """
        key_cols = self.key or (
            ("doc_id",) if "doc_id" in rows.columns else ("time", "link")
        )
        digest = left(sha2(to_json(struct(*key_cols), _KEY_JSON_OPTIONS), 256), lit(32))
        return rows.withColumns(
            {
                "_id": concat(lit(f"{stream_id}/{batch_id}/"), digest),
                "stream_id": lit(stream_id),
                "batch_id": lit(batch_id).cast("long"),
            }
        )


def open_store(uri: str, schema: str, as_they_come: bool = False) -> Store:
    """The store at ``mongodb://host/database.collection``, or else in the folder of that name."""
    parsed_uri = urlsplit(uri)
    if not parsed_uri.scheme.startswith("mongodb"):
        return ParquetStore(uri, schema, as_they_come=as_they_come)
    database, _, collection = parsed_uri.path.lstrip("/").partition(".")
    if not (database and collection):
        raise ValueError("A MongoDB address must end in /database.collection.")
    server_uri = parsed_uri._replace(path="/").geturl()
    return ConnectorStore(
        "mongodb",
        {"connection.uri": server_uri, "database": database, "collection": collection},
    )


def save_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` and read it back."""
    rows.write.mode("overwrite").parquet(path)
    return _read_back(rows, path)


def write_partitioned(
    rows: DataFrame, path: str, partition_col: str, *, keep_others: bool = False
) -> None:
    """Write a table partitioned by ``partition_col``, including a partition for nulls.

    ``keep_others`` enables dynamic partition overwrite, replacing only the partitions in ``rows``.
    Rebalancing writes a small partition as one file and splits a large one across many tasks.
    """
    _partitioned_writer(
        rows.hint("rebalance", partition_col), partition_col, keep_others
    ).parquet(path)


def _partitioned_writer(
    rows: DataFrame, partition_col: str, keep_others: bool = False
) -> DataFrameWriter:
    writer = rows.write.mode("overwrite").partitionBy(partition_col)
    return writer.option(
        "partitionOverwriteMode", "dynamic" if keep_others else "static"
    )


def write_unsorted(rows: DataFrame, path: str, partition_col: str) -> None:
    """Write a table partitioned by ``partition_col`` without a shuffle.

    Each task keeps a file open per partition value, and sorts only if it hits the open file limit.
    """
    with setting(
        rows.sparkSession,
        "spark.sql.maxConcurrentOutputFileWriters",
        str(_MAX_OPEN_FILES),
    ):
        _partitioned_writer(rows, partition_col).parquet(path)


def write_clustered(
    rows: DataFrame, path: str, row_group_bytes: int = ROW_GROUP_BYTES
) -> None:
    """Write a table partitioned by ``event_date``, clustered for data skipping on time and link.

    Each task gets one hour of rows, or part of a large hour, and sorts them by 15-minute bucket
    and ``link``. This gives row groups narrow min/max statistics on both. A Bloom filter skips
    row groups whose range includes a link that they do not contain.
    """
    with_hour_df = rows.withColumn("_hour", period_start("event_time", HOUR))
    sort_cols = (
        "event_date",
        period_start("event_time", _CLUSTER_SECONDS),
        "link",
        "event_time",
    )
    sorted_df = (
        with_hour_df.hint("rebalance", "_hour")
        .drop("_hour")
        .sortWithinPartitions(*sort_cols)
    )
    parquet_options = {
        "parquet.block.size": row_group_bytes,
        "parquet.bloom.filter.enabled#link": True,
        "parquet.bloom.filter.adaptive.enabled": True,
        "parquet.bloom.filter.candidates.number#link": 11,
    }
    # Parquet has no min/max statistics for INT96, Spark's default timestamp type.
    with setting(
        rows.sparkSession, "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"
    ):
        _partitioned_writer(sorted_df, "event_date").options(**parquet_options).parquet(
            path
        )


def save_clustered(rows: DataFrame, path: str) -> DataFrame:
    """Write a table with :func:`write_clustered` and read it back."""
    write_clustered(rows, path)
    return _read_back(rows, path)


def save_partitioned(
    rows: DataFrame, path: str, partition_col: str, *, keep_others: bool = False
) -> DataFrame:
    """Write a table with :func:`write_partitioned` and read it back."""
    write_partitioned(rows, path, partition_col, keep_others=keep_others)
    return _read_back(rows, path)


def save_by_outcome(rows: DataFrame, path: str, is_accepted: Column) -> DataFrame:
    """Write valid and invalid rows to ``outcome=accepted`` and ``outcome=rejected`` in one pass.

    Each partition can be read as a standalone table. Returns both, read back as one DataFrame.
    """
    rows = rows.withColumn(
        "outcome", when(is_accepted, "accepted").otherwise("rejected")
    )
    _partitioned_writer(rows, "outcome").parquet(path)
    return _read_back(rows, path)


def _read_back(rows: DataFrame, path: str) -> DataFrame:
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )
