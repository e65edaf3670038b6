"""Live tables converge to the same state regardless of batch boundaries, restarts or replays."""

import json
import random

import pytest
from pyspark.sql.functions import expr, isnull, lit
from support import (
    append_rows,
    as_messages,
    assert_matches_sql,
    assert_same_rows,
    create_df,
    delete_last_commit,
    timestamp_at,
    make_road_link,
    timestamp_string_at,
)

from roadbeat.catalog import get_all_jobs, get_expected_sql
from roadbeat.sources.stores import ParquetStore
from roadbeat.sources.tables import read_table
from roadbeat.streaming import live_events
from roadbeat.streaming.batches import build_period_filter
from roadbeat.streaming.upsert_table import UpsertTable

SOURCE_BY_JOB = {
    "ingest_positions": "position_messages",
    "stream_resume": "position_messages",
    "stream_link_windows": "position_messages",
    "stream_congestion_alerts": "position_messages",
    "stream_live_report": "position_messages",
    "stream_dedupe_positions": "position_messages",
    "stream_feed_health": "position_messages",
    "upsert_link_stats": "position_messages",
    "stream_latest_positions": "raw_positions",
    "stream_trip_sessions": "raw_positions",
    "stream_link_changes": "raw_positions",
    "stream_stalled_vehicles": "raw_positions",
    "stream_speed_vs_history": "raw_positions",
}


@pytest.mark.parametrize(
    "name",
    [
        "stream_trip_sessions",
        "stream_stalled_vehicles",
        "stream_dedupe_positions",
        "upsert_link_stats",
        "stream_link_windows",
    ],
)
def test_incremental_batch_skips_partitions_of_other_days(spark, tmp_path, name):
    job = get_all_jobs()[name]
    source = SOURCE_BY_JOB[name]
    data_dir = append_rows(tmp_path / "data", "link_stats", [])
    out_dir = tmp_path / "out"

    def append_readings(times, first_offset):
        payloads = [
            {"name": "1", "time": time, "link": "A", "speed": 0.0} for time in times
        ]
        messages = as_messages(map(json.dumps, payloads), first_offset)
        indexed_times = enumerate(times, first_offset)
        raw_rows = [
            (n, timestamp_at(0), "1", "A", "B", time, "A", 5.0, None, 0.0)
            for n, time in indexed_times
        ]
        append_rows(
            data_dir, source, messages if source == "position_messages" else raw_rows
        )

    append_readings(
        [timestamp_string_at(second) for second in range(0, 200, 10)], first_offset=0
    )
    job(spark, data_dir, str(out_dir))
    # Zero out the first day's files so that any attempt to read them fails.
    original_files = {file: file.read_bytes() for file in out_dir.rglob("*.parquet")}
    for file, content in original_files.items():
        file.write_bytes(bytes(len(content)))
    append_readings(
        [
            "1/1/1970 0:00:05",
            *(timestamp_string_at(500_000 + second) for second in range(0, 90, 10)),
        ],
        100,
    )
    result_df = job(spark, data_dir, str(out_dir))
    new_partitions = {
        file.parent.name
        for file in out_dir.rglob("*.parquet")
        if file not in original_files
    }
    assert original_files and not new_partitions & {
        file.parent.name for file in original_files
    }
    for file, content in original_files.items():
        file.write_bytes(content)
    assert_matches_sql(result_df, get_expected_sql(job), data_dir)


def test_late_reading_splits_multi_hour_stall(spark, tmp_path):
    job = get_all_jobs()["stream_stalled_vehicles"]
    data_dir = str(tmp_path / "data")

    def append_and_count_stalls(seconds, speed):
        rows = [
            (
                s,
                timestamp_at(0),
                "1",
                "A",
                "B",
                timestamp_string_at(s),
                "A",
                5.0,
                None,
                speed,
            )
            for s in seconds
        ]
        result_df = job(
            spark, append_rows(data_dir, "raw_positions", rows), str(tmp_path / "out")
        )
        assert_matches_sql(result_df, get_expected_sql(job), data_dir)
        return result_df.count()

    assert append_and_count_stalls(range(0, 7 * 3600, 20), speed=0.0) == 1
    assert append_and_count_stalls([3 * 3600 + 5], speed=9.0) == 2


def test_snapshot_rewrites_only_changed_partitions(spark, tmp_path):
    schema = "key STRING, day BIGINT"
    table = UpsertTable(str(tmp_path), schema, ("key",), "day", snapshot_every=2)
    for batch_id, rows in enumerate([[("a", 1), ("b", 2)], [], [("c", 2)], [], []]):
        table.upsert(create_df(spark, schema, rows), batch_id)
    assert [path.name for path in tmp_path.glob("kind=snapshot/batch_id=3/day=*")] == [
        "day=2"
    ]
    assert_same_rows(table.read(spark), [("a", 1), ("b", 2), ("c", 2)])


@pytest.mark.parametrize("divided_by", [None, "hour"])
def test_upsert_table_keeps_latest_rows_across_snapshots(spark, tmp_path, divided_by):
    schema = "key STRING, amount INT, hour BIGINT"
    table = UpsertTable(str(tmp_path), schema, ("key",), divided_by, snapshot_every=2)
    assert_same_rows(table.read(spark), [])

    def upsert(batch_id, rows, remove=()):
        def create_df_with_hour(rows):
            return create_df(
                spark, schema, [(*row, ord((row[0] or "-")[0])) for row in rows]
            )

        table.upsert(
            create_df_with_hour(rows),
            batch_id,
            remove=create_df_with_hour((key, None) for key in remove),
        )

    upsert(0, [("a", 1), ("b", 1), (None, 1)])
    upsert(1, [("a", None)], remove=["a", "b", "never there"])
    upsert(2, [("c", 3)], remove=[None])
    upsert(2, [("c", 3)], remove=[None])
    upsert(3, [("b", 4)])
    upsert(4, [])
    upsert(5, [])
    assert_same_rows(table.read(spark, before=2).drop("hour"), [("a", None), (None, 1)])
    assert_same_rows(table.read(spark).drop("hour"), [("a", None), ("b", 4), ("c", 3)])
    assert not any("batch_id=0" in file for file in table.read(spark).inputFiles())


@pytest.mark.parametrize("divided_by", [None, "hour"])
def test_table_directory_count_stays_bounded_across_batches(
    spark, tmp_path, divided_by
):
    schema = "key INT, amount INT, hour BIGINT"
    rng = random.Random(0)
    expected = {}
    dir_counts = []

    def run_batches(batch_ids):
        table = UpsertTable(
            str(tmp_path), schema, ("key",), divided_by, snapshot_every=2
        )
        for batch_id in batch_ids:
            deleted_row, *upserted_rows = [
                (key, batch_id, key % 2) for key in rng.sample(range(6), 4)
            ]
            # Only the first batch has a row for the last hour.
            upserted_rows += [(9, 0, 9)] * (batch_id == 0)
            table.upsert(
                create_df(spark, schema, upserted_rows),
                batch_id,
                create_df(spark, schema, [deleted_row]),
            )
            expected.pop(deleted_row[0], None)
            expected.update((row[0], row) for row in upserted_rows)
            dir_counts.append(
                len({file.parent for file in tmp_path.rglob("*.parquet")})
            )
        assert_same_rows(table.read(spark), expected.values())

    run_batches(range(3))
    first_run_files = list(tmp_path.rglob("*.parquet"))
    run_batches(range(3, 14))
    assert dir_counts[13] == dir_counts[9] == dir_counts[7]
    assert all(file.exists() for file in first_run_files)


@pytest.mark.parametrize(
    "period",
    ["key - 2", "date_from_unix_date(int(key))", "timestamp_seconds(key * 3600)"],
)
def test_period_filter_prunes_partitions(spark, tmp_path, period):
    df = (
        spark.range(40)
        .toDF("key")
        .withColumn("period", expr(f"if(key = 0, NULL, {period})"))
    )
    schema = ", ".join(map(" ".join, df.dtypes))
    table = UpsertTable(f"{tmp_path}/table", schema, ("key",), "period")
    store = ParquetStore(f"{tmp_path}/store", schema, "period")
    table.upsert(df, 0)
    store.append(df, 0)
    batch_filter = build_period_filter(df.filter("key IN (1, 30)"), "period")
    for predicate, expected_keys in [
        (batch_filter, [1, 30]),
        (isnull("period"), [0]),
        (lit(False), []),
    ]:
        for pruned_df in (
            table.read(spark, within=predicate),
            store.read_within(spark, predicate),
        ):
            assert sorted(row.key for row in pruned_df.collect()) == expected_keys
            assert len(pruned_df.inputFiles()) == len(expected_keys)


@pytest.mark.parametrize("name", ["stream_link_changes", "stream_stalled_vehicles"])
def test_late_corrections_apply_to_compacted_readings(spark, tmp_path, name):
    data_dir = append_rows(
        tmp_path / "data", "road_links", [make_road_link(*"AB"), make_road_link(*"BC")]
    )
    out_dir = tmp_path
    source_path = f"{data_dir}/raw_positions.parquet"
    appended_rows = []

    def append_readings(seconds, link, speed=0.0):
        readings = [
            ("1", "A", "C", timestamp_string_at(second), link, 5.0, None, speed)
            for second in seconds
        ]
        rows = [
            (doc_id, timestamp_at(0), *row)
            for doc_id, row in enumerate(readings, len(appended_rows))
        ]
        append_rows(data_dir, "raw_positions", rows)
        appended_rows.extend(rows)

    def run_stream_and_count():
        reader = spark.readStream.schema(spark.read.parquet(source_path).schema)
        inputs = [reader.option("maxFilesPerTrigger", 1).parquet(source_path)]
        if name == "stream_link_changes":
            inputs.append(read_table(spark, data_dir, "road_links"))
        maintain_table = (
            live_events.keep_link_changes
            if len(inputs) == 2
            else live_events.keep_stalls
        )
        result_df = maintain_table(*inputs, str(out_dir), fold_every=2).final()
        assert_matches_sql(result_df, get_expected_sql(get_all_jobs()[name]), data_dir)
        return result_df.count()

    append_readings(range(0, 200, 10), "AB")
    append_readings(range(100, 300, 10), "BC")
    for start in (4000, 4100, 4200):
        append_readings(range(start, start + 100, 10), "AB")
    initial_count = run_stream_and_count()
    assert {path.name for path in out_dir.glob("readings/batch_id=*")} == {
        f"batch_id={batch_range}" for batch_range in ("0-1", "2-3", 2, 3, 4)
    }
    assert spark.read.parquet(f"{out_dir}/readings/batch_id=0-1").count() == 30

    # Replay the batch that triggered compaction, then send a correction for the compacted hour.
    delete_last_commit(out_dir / "checkpoint")
    assert run_stream_and_count() == initial_count
    append_readings([200], "AB", speed=9.0)
    assert run_stream_and_count() > initial_count
