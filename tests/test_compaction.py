"""Tests that compaction bounds file counts and keeps stores complete and consistent after failures."""

import threading
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from support import (
    append_rows,
    assert_same_rows,
    create_df,
    timestamp_at,
    position_payload,
    collect_rows,
)

from roadbeat.schemas import RAW_STORE_SCHEMA, STATS_STORE_SCHEMA
from roadbeat.sources.parts import Part, select_current_parts, list_parts
from roadbeat.sources.stores import ParquetStore
from roadbeat.sources.tables import read_tables, stream_table
from roadbeat.sources.topics import FolderTopic
from roadbeat.streaming import compaction
from roadbeat.streaming.batches import drain_and_stop
from roadbeat.streaming.compaction import CompactionPolicy, Compactor, StreamProgress
from roadbeat.streaming.ingest import (
    Destination,
    compact_live_stores,
    ingest,
    start_ingest,
)

MIDNIGHT = 3600
IMMEDIATE_COMPACTION = CompactionPolicy(every=2, quiet_batches=0, grace_seconds=0)


class IngestionHarness:
    """A test topic that yields one micro-batch per file, and its destination stores."""

    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.folder = folder
        self.sent = 0
        self.topic = FolderTopic(
            f"{folder}/position_messages.parquet", files_per_batch=1
        )
        self.to = Destination(
            ParquetStore(
                f"{folder}/raw_positions.parquet", RAW_STORE_SCHEMA, as_they_come=True
            ),
            ParquetStore(f"{folder}/link_stats.parquet", STATS_STORE_SCHEMA),
            f"{folder}/checkpoint",
        )

    def send(self, num_batches: int) -> None:
        """Publish batches, each with a late position, an on-time one and a malformed message."""
        for _ in range(num_batches):
            payloads = [
                position_payload(0, speed=self.sent),
                position_payload(MIDNIGHT),
                "?",
            ]
            offset_payloads = enumerate(payloads, self.sent)
            rows = [
                (0, offset, timestamp_at(MIDNIGHT), payload.encode())
                for offset, payload in offset_payloads
            ]
            append_rows(self.folder, "position_messages", rows)
            self.sent += len(rows)

    def ingest(self, policy: CompactionPolicy = IMMEDIATE_COMPACTION) -> None:
        with self.to.compactor(self.spark, policy) as compactor:
            drain_and_stop(
                start_ingest(
                    self.topic.subscribe(self.spark), self.to, compactor=compactor
                )
            )

    def assert_whole(self) -> None:
        raw_df, stats_df = self.to.read(self.spark)
        assert_same_rows(
            raw_df.select("doc_id.msg_offset"), [(n,) for n in range(self.sent)]
        )
        expected_speed_sum = sum(range(0, self.sent, 3)) + 4.0 * self.sent / 3
        assert collect_rows(stats_df.agg(F.sum("vcount"), F.sum("speed_sum"))) == [
            (self.sent, expected_speed_sum)
        ]

    def files(self, store: ParquetStore) -> Counter:
        return Counter(
            file.parent.name for file in Path(store.path).glob("batch_id=*/*/*.parquet")
        )


@pytest.fixture
def feed(spark, tmp_path) -> IngestionHarness:
    return IngestionHarness(spark, tmp_path)


def test_compacts_to_one_file_per_day_including_late_rows(spark, feed):
    for num_batches in (7, 1):
        feed.send(num_batches)
        feed.ingest()
        feed.assert_whole()
        for store in feed.to.folders:
            assert list(feed.files(store).values()) == [1, 1, 1]
            assert len(list(Path(store.path).glob("batch_id=*"))) == 1
        assert feed.to.stats.read(spark).count() == 3
    # The second run moves the first run's output to _replaced instead of deleting it.
    assert (
        len(list(Path(feed.to.raw.path).glob("_replaced/*/batch_id=0-6/*/*.parquet")))
        == 3
    )
    with pytest.raises(ValueError, match="compacted"):
        stream_table(spark, str(feed.folder), "raw_positions")


def test_crash_during_compaction_causes_no_data_loss_or_duplicates(
    spark, feed, monkeypatch
):
    feed.send(2)
    ingest(spark, feed.topic, feed.to)
    original_move = compaction.move_folder
    crash_count = 0

    def fail_after_two_moves(*args):
        if next(remaining_moves, None) is None:
            raise OSError("The compactor has died.")
        original_move(*args)

    monkeypatch.setattr(compaction, "move_folder", fail_after_two_moves)
    while True:
        remaining_moves = iter(range(2))
        try:
            with feed.to.compactor(spark, IMMEDIATE_COMPACTION):
                pass
            break
        except OSError:
            crash_count += 1
            feed.assert_whole()
            raw_df, stats_df = read_tables(
                spark, str(feed.folder), "raw_positions", "link_stats"
            )
            assert (
                raw_df.count() == stats_df.agg(F.sum("vcount")).first()[0] == feed.sent
            )
    feed.assert_whole()
    assert crash_count >= 8 and sum(feed.files(feed.to.stats).values()) == 3


def test_concurrent_reader_sees_consistent_stores(spark, feed):
    feed.send(8)
    observed_counts = []
    stop_event = threading.Event()

    def poll_stores():
        while not stop_event.is_set():
            raw_df, stats_df = feed.to.read(spark)
            observed_counts.append(
                (raw_df.count(), stats_df.agg(F.sum("vcount")).first()[0] or 0)
            )

    reader = threading.Thread(target=poll_stores)
    reader.start()
    try:
        feed.ingest(replace(IMMEDIATE_COMPACTION, grace_seconds=10))
        assert reader.is_alive()
    finally:
        stop_event.set()
        reader.join()
    assert (
        all(raw_count == vcount for raw_count, vcount in observed_counts)
        and len(set(observed_counts)) > 2
    )


def write_batch(store: ParquetStore, batch_id: int, template: Path, days=(0,)) -> None:
    for day in days:
        folder = Path(store.batch_folder(batch_id), f"day={day}")
        folder.mkdir(parents=True)
        (folder / "rows.parquet").write_bytes(template.read_bytes())


@pytest.fixture
def template(spark, tmp_path) -> Path:
    create_df(spark, "amount BIGINT", [(1,)]).coalesce(1).write.parquet(
        f"{tmp_path}/template"
    )
    return next(tmp_path.glob("template/*.parquet"))


def test_folder_count_stays_bounded_as_batches_accumulate(spark, tmp_path, template):
    store = ParquetStore(f"{tmp_path}/store", "amount BIGINT, day INT", "day")
    folder_counts = {}

    def get_progress() -> StreamProgress:
        return StreamProgress(batch_id, lambda day: day < f"day={batch_id // 100}")

    with Compactor(
        spark, {store: None}, get_progress, replace(IMMEDIATE_COMPACTION, every=1000)
    ) as compactor:
        for batch_id in range(200):
            compactor.note_batch(batch_id)
            write_batch(store, batch_id, template, days=[batch_id // 100])
            folder_counts[batch_id] = len(list(Path(store.path).glob("batch_id=*")))
            if batch_id % 20 == 19:
                compactor.run_pass(quiet_batches=10)
    assert folder_counts[199] <= folder_counts[39] + 2
    assert len(list(Path(store.path).rglob("*.parquet"))) == 2
    assert_same_rows(
        store.read(spark).groupBy("day").sum("amount"), [(0, 100), (1, 100)]
    )


def test_large_partition_is_rewritten_only_when_closed_and_idle(
    spark, tmp_path, template
):
    store = ParquetStore(f"{tmp_path}/store", "amount BIGINT, day INT", "day")
    store.append(
        spark.range(20_000).selectExpr("xxhash64(id) amount", "int(id % 2) day"), 0
    )
    for batch_id in (1, 2):
        write_batch(store, batch_id, template, days=[0, 1])
    policy = replace(IMMEDIATE_COMPACTION, small_bytes=10_000)

    def compact_and_get_batch_ranges(last_batch_id: int) -> set[tuple]:
        progress = StreamProgress(last_batch_id, lambda day: day == "day=0")
        Compactor(spark, {store: None}, lambda: progress, policy).run_pass(
            quiet_batches=5
        )
        return {
            part[:3]
            for part in select_current_parts(
                list_parts(spark, store.path), last_batch_id
            )
        }

    open_day_ranges = {("day=1", 0, 0), ("day=1", 1, 2)}
    assert compact_and_get_batch_ranges(last_batch_id=3) == {
        ("day=0", 0, 0),
        ("day=0", 1, 2),
        *open_day_ranges,
    }
    assert compact_and_get_batch_ranges(last_batch_id=7) == {
        ("day=0", 0, 2),
        *open_day_ranges,
    }


def test_part_is_current_until_superseded_by_committed_compaction():
    batch_parts = [
        Part("day=0", batch_id, batch_id, False, "") for batch_id in range(-1, 4)
    ]
    compacted = [Part("day=0", 0, 1, True, ""), Part("day=0", 0, 3, True, "")]
    assert select_current_parts([*compacted, *batch_parts], 2) == [
        batch_parts[0],
        compacted[0],
        batch_parts[3],
    ]
    assert select_current_parts([*batch_parts, *compacted], 3) == [
        batch_parts[0],
        compacted[1],
    ]


def test_compaction_job_runs_multiple_batches_and_is_idempotent(
    spark, small_data, tmp_path
):
    first_run_rows = collect_rows(compact_live_stores(spark, small_data, str(tmp_path)))
    assert len(list(tmp_path.glob("*/checkpoint/commits/[0-9]*"))) == 4
    files = set(tmp_path.rglob("*.parquet"))
    assert_same_rows(
        compact_live_stores(spark, small_data, str(tmp_path)), first_run_rows
    )
    assert set(tmp_path.rglob("*.parquet")) == files


def test_empty_topic_returns_no_rows(spark, tmp_path):
    assert (
        compact_live_stores(
            spark, append_rows(tmp_path, "position_messages", [])
        ).count()
        == 0
    )
