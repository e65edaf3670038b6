"""Store maintenance jobs are idempotent and do not lose data."""

from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException
from support import (
    append_rows,
    as_messages,
    assert_same_rows,
    timestamp_at,
    position_payload,
    collect_rows,
    read_table_rows,
    timestamp_string_at,
)

from roadbeat.plans.reports.batches import link_report_daily
from roadbeat.plans.stores import history, upkeep
from roadbeat.sources.tables import read_table
from roadbeat.streaming.ingest import continue_stats_store


@pytest.mark.parametrize(
    "job",
    [upkeep.migrate_raw_store, upkeep.compact_link_stats, upkeep.backfill_link_stats],
)
def test_job_is_idempotent_and_preserves_unrelated_files(
    spark, awkward_data, tmp_path, job
):
    (tmp_path / "notes.txt").write_text("keep me")
    first_run_rows = collect_rows(job(spark, awkward_data, str(tmp_path)))
    assert_same_rows(job(spark, awkward_data, str(tmp_path)), first_run_rows)
    assert (tmp_path / "notes.txt").exists()
    assert len(list(tmp_path.glob("*/event_date=*"))) >= 3


def test_dedupe_copy_and_quarantine_counts_sum_to_input_count(
    spark, awkward_data, tmp_path
):
    deduplicated_df = upkeep.dedupe_raw_store(spark, awkward_data, str(tmp_path))
    quarantine_count = spark.read.parquet(
        f"{tmp_path}/raw-deduplicated/quarantine"
    ).count()
    copy_count = sum(
        count for (count,) in collect_rows(deduplicated_df.select("copies"))
    )
    assert quarantine_count and copy_count + quarantine_count == len(
        read_table_rows(awkward_data, "raw_positions")
    )
    assert upkeep.last_versions(deduplicated_df).count() == deduplicated_df.count()


def test_backfill_without_raw_rows_clears_only_target_partition(
    spark, awkward_data, tmp_path
):
    upkeep.backfill_link_stats(spark, awkward_data, str(tmp_path))
    store_path = f"{tmp_path}/stats-backfilled"
    other_partition_rows = collect_rows(
        spark.read.parquet(store_path).filter("NOT event_date <=> DATE '2024-01-30'")
    )
    assert len(other_partition_rows) < spark.read.parquet(store_path).count()
    day = date(2024, 1, 30)
    upkeep.backfill(
        read_table(spark, awkward_data, "raw_positions"), store_path, day, day
    )
    assert_same_rows(spark.read.parquet(store_path), other_partition_rows)


def test_incremental_expiry_recovers_from_failure_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    fields = ("1", "A", "B", timestamp_string_at(0), "AB", 1.0, None)
    rows = [
        (n, timestamp_at(seconds), *fields, float(n))
        for n, seconds in enumerate([0, 1000, 3000, 4000])
    ]
    data_dir = append_rows(tmp_path, "raw_positions", rows)
    out_dir = f"{tmp_path}/out"
    original_save_table = history.save_table

    def fail_on_partition_rewrite(df, path):
        if "stored_day=" in path:
            raise OSError("The store is down.")
        return original_save_table(df, path)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="is down"):
        patch.setattr(history, "save_table", fail_on_partition_rewrite)
        history.expire_raw_store(spark, data_dir, out_dir, timestamp_string_at(2000))
    expected = [("history", None, timestamp_at(0), "AB", 3, 3, 1.0)]
    expected += [("raw", 3, timestamp_at(0), "AB", 1, 1, 3.0)]
    for _ in range(2):
        assert_same_rows(history.expire_raw_store(spark, data_dir, out_dir), expected)


def test_daily_reports_overwrite_only_dates_present_in_input(spark, tmp_path):
    def run(name: str, *stats: tuple):
        rows = [
            (n, timestamp_at(0), timestamp_string_at(seconds), link, 1, 5.0)
            for n, (seconds, link) in enumerate(stats)
        ]
        data_dir = append_rows(tmp_path / name, "link_stats", rows)
        reports_df = link_report_daily(spark, data_dir, f"{tmp_path}/out")
        return reports_df.select("event_date", "min_link")

    run("first", (0, "old"), (3600, "old"))
    assert_same_rows(
        run("second", (3600, "new")),
        [(date(2024, 1, 31), "old"), (date(2024, 2, 1), "new")],
    )


def test_incremental_ingest_preserves_existing_files_and_is_idempotent(spark, tmp_path):
    append_rows(
        tmp_path,
        "link_stats",
        [(0, timestamp_at(0), timestamp_string_at(0), "A", 3, 8.0)],
    )
    data_dir = append_rows(
        tmp_path, "position_messages", as_messages([position_payload(0)])
    )
    out_dir = tmp_path / "out"

    def run(**bounds):
        report = continue_stats_store(spark, data_dir, str(out_dir), **bounds).collect()
        return report, {
            file: file.stat().st_mtime_ns for file in out_dir.rglob("*.parquet")
        }

    report, mtimes = run()
    assert report == [("A", 4, "A", 7.0, 3, 1)] and run() == (report, mtimes)
    append_rows(
        tmp_path, "position_messages", as_messages([position_payload(5, "B", 9.0)], 1)
    )
    report, mtimes_after_append = run()
    assert (
        report == [("B", 1, "B", 9.0, 3, 2)]
        and mtimes.items() < mtimes_after_append.items()
    )
    with pytest.raises(SparkRuntimeException, match="holds no link statistics"):
        run(start="1/3/2024 0:00:00")


def test_recovery_lists_runs_and_quarantines_rows_missing_name_or_time(spark, tmp_path):
    events = [("a", 0), ("b", 0), ("a", 6), (None, 11), ("a", 9000), ("c", None)]
    rows = [
        (
            n,
            timestamp_at(0),
            name,
            "A",
            "B",
            None if seconds is None else timestamp_string_at(seconds),
            "AB",
            1.0,
            1.0,
            1.0,
        )
        for n, (name, seconds) in enumerate(events)
    ]
    runs_df = history.recover_runs(
        spark, append_rows(tmp_path, "raw_positions", rows), str(tmp_path)
    )
    expected_ticks = [(1, "a", 0), (1, "b", 0), (1, "a", 5), (2, "a", 0)]
    assert_same_rows(runs_df.select("run_no", "name", "t"), expected_ticks)
    expected_runs = [
        (1, timestamp_at(0), timestamp_at(11), 2),
        (2, timestamp_at(9000), timestamp_at(9000), 1),
    ]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/runs/list"), expected_runs)
    quarantine_df = spark.read.parquet(f"{tmp_path}/runs/quarantine")
    assert_same_rows(quarantine_df.select("doc_id"), [(3,), (5,)])
