"""Small-file compaction for a stream's Parquet stores, run while the stream keeps writing.

Compacted data is written to a staging directory and published by a rename, so the file system must
support atomic directory renames. It contains only committed batches, which are immutable, and its
directory name makes readers skip the source parts. A crash at any point leaves results unchanged.
"""

import time
import uuid
from collections import defaultdict
from collections.abc import Callable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from roadbeat.session import clone_session
from roadbeat.sources.folders import (
    exists,
    glob_paths,
    move_folder,
    remove_temp_folder,
    get_size_bytes,
)
from roadbeat.sources.parts import Part, select_current_parts, list_parts
from roadbeat.sources.stores import ParquetStore

MergeFunc = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class CompactionPolicy:
    """Settings that control when compaction runs and which parts it rewrites.

    A pass starts after ``every`` batches, unless the previous pass is still running. A closed
    partition is fully compacted once it has received no rows for ``quiet_batches``. In other
    partitions, only the latest parts under ``small_bytes`` are compacted, so neither a busy day nor
    occasional late rows cause repeated full rewrites. Superseded parts are retained for
    ``grace_seconds`` so that in-flight queries can finish reading them.
    """

    every: int = 12
    quiet_batches: int = 120
    small_bytes: int = 128 * 1024**2
    grace_seconds: float = 60.0


class StreamProgress(NamedTuple):
    """A stream's last committed batch ID and a predicate for whether a partition is closed."""

    through: int
    is_closed: Callable[[str], bool] = lambda partition: False


class Compactor:
    """Compacts the stores of one stream in a background thread.

    ``stores`` maps each store to its merge function, or to None to keep all rows. ``horizon`` is
    called before each pass to get the stream's progress. Exiting the ``with`` block compacts all
    closed partitions, idle or not, and waits for the grace period. Only directories written in this
    run are deleted. Those from earlier runs are moved to the store's ``_replaced`` directory, which
    readers ignore.
    """

    def __init__(
        self,
        spark: SparkSession,
        stores: Mapping[ParquetStore, MergeFunc | None],
        horizon: Callable[[], StreamProgress],
        policy: CompactionPolicy,
    ):
        self._spark = clone_session(spark)
        self._stores = stores
        self._horizon, self._policy = horizon, policy
        self._worker = ThreadPoolExecutor(1, "compaction")
        self._running: Future | None = None
        self._batches_since_pass = 0
        self._made: set[tuple[ParquetStore, str]] = set()
        self._replaced_at: dict[str, float] = {}

    def __enter__(self) -> "Compactor":
        return self

    def __exit__(self, exc_type: type | None, *_: object) -> None:
        self._worker.shutdown()
        if exc_type is None:
            self._raise_if_failed()
            self.run_pass(quiet_batches=0)
            if self._replaced_at:
                time.sleep(self._policy.grace_seconds)
                for store in self._stores:
                    self._tidy(store, self._horizon().through)

    def note_batch(self, batch_id: int) -> None:
        """Register a batch written by this run, and start a compaction pass if one is due.

        Re-raises any error from an earlier pass so that small files do not accumulate unnoticed.
        """
        self._note_made(batch_id)
        if self._running is None or self._running.done():
            self._raise_if_failed()
            if self._batches_since_pass >= self._policy.every:
                self._running = self._worker.submit(
                    self.run_pass, self._policy.quiet_batches
                )
                self._batches_since_pass = 0
        self._batches_since_pass += 1

    def compact_before(self, batch_id: int) -> None:
        """Like :meth:`note_batch`, but run the pass synchronously, without a ``with`` block.

        Intended for stores that are read only by their own stream. Passes are scheduled by batch
        ID, so they still trigger when each run processes only a few batches.
        """
        self._note_made(batch_id)
        if batch_id > 0 and batch_id % self._policy.every == 0:
            self.run_pass(self._policy.quiet_batches)

    def run_pass(self, quiet_batches: int) -> None:
        """Compact eligible parts in every store, and clean up expired superseded parts."""
        progress = self._horizon()
        for store, merge in self._stores.items():
            by_partition = defaultdict(list)
            for part in select_current_parts(
                list_parts(self._spark, store.path), progress.through
            ):
                # The store's seed data (negative batch IDs) is never compacted.
                if part.first >= 0:
                    by_partition[part.division].append(part)
            candidates = (
                self._due(parts, progress, quiet_batches)
                for parts in by_partition.values()
            )
            if part_groups := list(filter(None, candidates)):
                self._fold(store, merge, part_groups)
            self._tidy(store, progress.through)

    def _note_made(self, batch_id: int) -> None:
        self._made.update((store, f"batch_id={batch_id}") for store in self._stores)

    def _raise_if_failed(self) -> None:
        if self._running:
            self._running.result()

    def _due(
        self, parts: list[Part], horizon: StreamProgress, quiet_batches: int
    ) -> list[Part]:
        """Select the parts of one partition to compact together, oldest first."""
        latest = parts[-1]
        if len(parts) == 1 and latest.is_folded:
            return []
        if (
            horizon.is_closed(latest.division)
            and latest.last <= horizon.through - quiet_batches
        ):
            return parts
        threshold = self._policy.small_bytes
        small_parts = list(
            takewhile(
                lambda part: get_size_bytes(self._spark, part.path) < threshold,
                parts[::-1],
            )
        )
        return small_parts[::-1] if len(small_parts) > 1 else []

    def _fold(
        self,
        store: ParquetStore,
        merge: MergeFunc | None,
        part_groups: list[list[Part]],
    ) -> None:
        spark = self._spark
        staging_dir = f"{store.path}/_folding-{uuid.uuid4().hex}"
        df = store.read_parts(
            spark, [part for parts in part_groups for part in parts]
        ).drop("batch_id")
        try:
            store.write_regrouped(merge(df) if merge else df, staging_dir)
            for parts in part_groups:
                folder, partition = (
                    f"batch_id={parts[0].first}-{parts[-1].last}",
                    parts[0].division,
                )
                if not exists(spark, f"{store.path}/{folder}"):
                    self._made.add((store, folder))
                move_folder(
                    spark,
                    f"{staging_dir}/{partition}",
                    f"{store.path}/{folder}/{partition}",
                )
        finally:
            remove_temp_folder(spark, staging_dir)

    def _tidy(self, store: ParquetStore, through: int) -> None:
        """Remove superseded parts whose grace period has expired, then empty batch directories."""
        parts = list_parts(self._spark, store.path)
        now = time.monotonic()
        current_parts = set(select_current_parts(parts, through))
        active_folders = set()
        for part in parts:
            folder = part.path.split("/")[-2]
            is_superseded = part.last <= through and part not in current_parts
            superseded_at = (
                self._replaced_at.setdefault(part.path, now) if is_superseded else now
            )
            if now - superseded_at > self._policy.grace_seconds:
                self._clear(store, folder, f"{folder}/{part.division}")
                del self._replaced_at[part.path]
            else:
                active_folders.add(folder)
        for path in glob_paths(self._spark, f"{store.path}/batch_id=[0-9]*"):
            folder = path.rpartition("/")[2]
            if (
                folder not in active_folders
                and int(folder.replace("-", "=").split("=")[-1]) <= through
            ):
                self._clear(store, folder, folder)
                self._made.discard((store, folder))

    def _clear(self, store: ParquetStore, folder: str, relative_path: str) -> None:
        if (store, folder) in self._made:
            remove_temp_folder(self._spark, f"{store.path}/{relative_path}")
        else:
            archive_path = f"{store.path}/_replaced/{uuid.uuid4().hex}/{relative_path}"
            move_folder(self._spark, f"{store.path}/{relative_path}", archive_path)
