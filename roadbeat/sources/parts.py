"""Resolve which folders of a Parquet store are visible to readers.

A batch writes ``batch_id=7/<partition>``, and compaction merges several of those into
``batch_id=0-7/<partition>``. The folder names carry all part metadata: a part is visible once its
stream has committed its last batch, until a visible part of the same partition with a wider batch
range supersedes it.
"""

import json
import math
import re
from collections.abc import Iterable
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from roadbeat.sources.folders import (
    qualify_path,
    glob_paths,
    read_text_file,
    write_text_file,
)

_PART_PATH_PATTERN = re.compile(
    r"/batch_id=(?P<first>-?\d+)(?:-(?P<last>\d+))?/(?P<division>[^/]+)$"
)
# Spark's placeholder for a null value in a partition folder name.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Part(NamedTuple):
    """The data that batches ``first`` through ``last`` wrote to one partition, such as a day."""

    division: str
    first: int
    last: int
    is_folded: bool
    path: str


def list_parts(spark: SparkSession, store_path: str) -> list[Part]:
    """List all parts of a store, including uncommitted and superseded ones."""
    matches = filter(
        None,
        map(
            _PART_PATH_PATTERN.search, glob_paths(spark, f"{store_path}/batch_id=*/*=*")
        ),
    )
    return [
        Part(
            m[3],
            int(m["first"]),
            int(m["last"] or m["first"]),
            bool(m["last"]),
            m.string,
        )
        for m in matches
    ]


def select_current_parts(parts: Iterable[Part], max_batch_id: float) -> list[Part]:
    """Select the parts that cover each row through ``max_batch_id`` exactly once, oldest first."""
    current_parts, last_batch_by_partition = [], {}
    for part in sorted(
        parts, key=lambda part: (part.first, -part.last, not part.is_folded)
    ):
        if (
            last_batch_by_partition.get(part.division, -math.inf)
            < part.last
            <= max_batch_id
        ):
            last_batch_by_partition[part.division] = part.last
            current_parts.append(part)
    return current_parts


def prune_partitions(
    spark: SparkSession, schema: str, partitions: Iterable[str], condition: Column
) -> set[str]:
    """Return the ``column=value`` partition names of one table that satisfy ``condition``.

    Spark lists the files in every input folder before it prunes partitions. Pruning by name first
    avoids that listing for the hours a batch does not touch, and runs no Spark job.
    """
    if not (names := sorted(set(partitions))):
        return set()

    def to_sql_row(index: int, name: str) -> str:
        value = unquote(name.partition("=")[2])
        literal = "NULL" if value == _NULL_PARTITION else f"X'{value.encode().hex()}'"
        return f"({index}, {literal})"

    field = StructType.fromDDL(schema)[names[0].partition("=")[0]]
    raw_df = spark.sql(
        "VALUES " + ", ".join(to_sql_row(*entry) for entry in enumerate(names))
    )
    typed_df = raw_df.withColumn(
        field.name, col("col2").cast("string").cast(field.dataType)
    )
    return {
        names[index] for (index,) in typed_df.filter(condition).select("col1").collect()
    }


def bind_to_checkpoint(spark: SparkSession, store_path: str, checkpoint: str) -> None:
    """Bind a store to a checkpoint so that readers see only the batches it has committed."""
    if get_bound_checkpoint(spark, store_path) != (
        qualified_path := qualify_path(spark, checkpoint)
    ):
        write_text_file(spark, f"{store_path}/_checkpoint", qualified_path)


def get_bound_checkpoint(spark: SparkSession, store_path: str) -> str | None:
    """Return the checkpoint location that a store is bound to, if any."""
    return read_text_file(spark, f"{store_path}/_checkpoint") or None


def stream_id(spark: SparkSession, checkpoint: str) -> str | None:
    """Return the query ID, which is stable across restarts, or None without a checkpoint."""
    metadata = read_text_file(spark, f"{checkpoint}/metadata")
    return json.loads(metadata)["id"] if metadata else None


def get_last_committed_batch(spark: SparkSession, checkpoint: str | None) -> float:
    """Return a stream's last committed batch ID, or -1 if it has no commits.

    Without a checkpoint, return infinity so that all batches are visible.
    """
    if not (checkpoint and stream_id(spark, checkpoint)):
        return math.inf
    # Spark retains only the latest 100 commit files.
    commit_paths = glob_paths(spark, f"{checkpoint}/commits/[0-9]*")
    return max((int(path.rpartition("/")[2]) for path in commit_paths), default=-1)


def list_committed_parts(spark: SparkSession, *store_paths: str) -> list[list[Part]]:
    """List each store's current parts, using the same commit for stores of the same stream."""
    checkpoints = [get_bound_checkpoint(spark, path) for path in store_paths]
    previous_commits = None
    while True:
        commits = {
            checkpoint: get_last_committed_batch(spark, checkpoint)
            for checkpoint in set(checkpoints)
        }
        listings = [
            (list_parts(spark, path), commits[checkpoint])
            for path, checkpoint in zip(store_paths, checkpoints)
        ]
        # A compacted part past the commit means the stream has advanced and may have deleted parts.
        is_stale = any(
            part.is_folded and part.last > last_batch
            for parts, last_batch in listings
            for part in parts
        )
        if not is_stale:
            return [
                select_current_parts(parts, last_batch)
                for parts, last_batch in listings
            ]
        if commits == previous_commits:
            raise ValueError(
                f"{store_paths} hold batches that their checkpoint does not know of."
            )
        previous_commits = commits
