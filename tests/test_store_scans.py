"""Store scans prune partitions and row groups without dropping matching rows."""

import random
import re
from datetime import UTC, datetime, timedelta
from itertools import product

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import (
    col,
    floor,
    format_string,
    rand,
    timestamp_seconds,
    xxhash64,
)
from support import create_df, collect_rows, count_jobs_and_input_records

from roadbeat.functions.times import format_time, pad_bound
from roadbeat.operators.columns import with_event_date
from roadbeat.plans.reports.time_range import in_text_range
from roadbeat.plans.stages.report_stages import stats_scan
from roadbeat.sources.stores import save_clustered, write_clustered

LINKS, TICKS = 400, 720
ROW_COUNT = LINKS * TICKS


@pytest.fixture(scope="module")
def clustered(spark, tmp_path_factory):
    """A data directory with two hours of stats for even-numbered links, from shuffled input."""
    folder = tmp_path_factory.mktemp("clustered")
    start = datetime(2024, 2, 1, 8, tzinfo=UTC)
    event_time = timestamp_seconds(col("id") % TICKS * 10 + int(start.timestamp()))
    link = format_string("L%03d", floor(col("id") / TICKS) * 2)
    stats_df = spark.range(ROW_COUNT).orderBy(xxhash64("id"))
    stats_df = stats_df.select(format_time(event_time), link, rand(0)).toDF(
        "time", "link", "vspeed"
    )
    original_conf = spark.conf.getAll
    write_clustered(
        with_event_date(stats_df),
        f"{folder}/link_stats.parquet",
        row_group_bytes=64_000,
    )
    assert spark.conf.getAll == original_conf
    return folder


def count_matched_and_scanned_rows(spark, folder, **filters) -> tuple[int, int]:
    df = stats_scan(spark, str(folder), **filters)
    matched_counts = []
    _, scanned = count_jobs_and_input_records(
        spark, lambda: matched_counts.append(df.toArrow().num_rows)
    )
    return matched_counts[0], scanned


def test_time_range_filter_prunes_row_groups(spark, clustered):
    files = clustered.glob("*/event_date=2024-02-01/*.parquet")
    assert sum(pq.ParquetFile(file).num_row_groups for file in files) > 50
    assert count_matched_and_scanned_rows(spark, clustered) == (ROW_COUNT, ROW_COUNT)
    half_hour = {"start": "1/2/2024 8:15:00", "end": "1/2/2024 8:44:59"}
    matched, scanned = count_matched_and_scanned_rows(spark, clustered, **half_hour)
    assert matched == ROW_COUNT / 4 and scanned < 1.1 * matched
    assert (
        count_matched_and_scanned_rows(spark, clustered, start="1/2/2024 9:30:00")[0]
        == ROW_COUNT / 4
    )
    assert (
        count_matched_and_scanned_rows(spark, clustered, end="1/2/2024 8:00:00")[0]
        == LINKS
    )


def test_link_filter_prunes_row_groups(spark, clustered):
    matched, scanned = count_matched_and_scanned_rows(spark, clustered, link="L400")
    assert matched == TICKS and scanned < ROW_COUNT / 8
    # L401 is within the min/max bounds of the same row groups, so only Bloom filters can skip them.
    assert count_matched_and_scanned_rows(spark, clustered, link="L401") == (0, 0)


@pytest.fixture(scope="module")
def spelled(spark, tmp_path_factory):
    """A store with padded and unpadded timestamps on non-consecutive days, plus invalid values."""
    days = [datetime(2023, 12, 20) + timedelta(days=9 * i) for i in range(24)]
    times = ["00:00:00", "0:0:0", "9:9:9", "09:59:59", "19:5:07", "23:59:59"]
    timestamps = [
        f"{day.day:0{day_width}}/{day.month:0{month_width}}/{day.year:04} {time_of_day}"
        for day in [*days, datetime(987, 1, 1)]
        for day_width, month_width, time_of_day in product((1, 2), (1, 2), times)
    ]
    timestamps += [
        None,
        "",
        "1735",
        "31/02/2024 10:00:00",
        "2024-01-31T23:00:00",
        "15/01/2024",
    ]
    stats_df = create_df(
        spark, "time STRING, link STRING", [(text, "A") for text in timestamps]
    )
    return timestamps, save_clustered(
        with_event_date(stats_df), f"{tmp_path_factory.mktemp('text')}/stats"
    )


def test_text_range_partition_pruning_preserves_results(spelled):
    timestamps, store_df = spelled
    rng = random.Random(0)
    ranges = [
        sorted(rng.choices(timestamps[:-6], k=2), key=pad_bound) for _ in range(12)
    ]
    ranges += [("1/1/2024 0:0:0", "28/6/2024 23:59:59"), ("16/1/2024 0:0:0",) * 2]
    for start, end in ranges:
        expected = [
            text
            for text in timestamps
            if text and pad_bound(start) <= text <= pad_bound(end)
        ]
        actual = collect_rows(in_text_range(store_df, start, end).select("time"))
        assert sorted(text for (text,) in actual) == sorted(expected)


def test_text_range_scans_only_candidate_date_partitions(spelled, capsys):
    df = in_text_range(spelled[1], "16/1/2024 0:00:00", "16/1/2024 9:00:00")
    assert len(df.collect()) == 2
    df.explain("formatted")
    assert re.search(r"PartitionFilters: .*event_date", capsys.readouterr().out)
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    # The requested date's partition and the null-date partition.
    assert scan.metrics().apply("numPartitions").value() == 2
