"""Test the pipeline end to end, from a small hand-written trajectory table to the report."""

import json

import pytest
from support import (
    NAN,
    append_rows,
    assert_same_rows,
    create_df,
    timestamp_at,
    collect_rows,
    timestamp_string_at,
)

from roadbeat.operators.link_stats import merge_statistics
from roadbeat.plans.feed.publishing import publish
from roadbeat.plans.feed.snapshots import (
    normalize_trajectories,
    build_snapshots,
    save_in_tick_order,
)
from roadbeat.plans.reports.time_range import fetch_report
from roadbeat.plans.stages.publish_stages import json_encode, topic_publish
from roadbeat.schemas import POSITION_FIELDS, STATS_STORE_SCHEMA, WAITING_LINK
from roadbeat.sources.topics import FolderTopic
from roadbeat.streaming.ingest import Destination, ingest, publish_ingest_and_report

# The second tick falls in the next month.
START = "31/01/2024 23:59:55"
HALF_YEAR = ("1/1/2024 0:00:00", "28/06/2024 23:59:59")
TRAJECTORY_ROWS = [
    ("0", 5, "E", "W", 0, "EW", 25.0, None, 50.0),
    ("1", 5, "E", "W", 0, "EW", 0.0, 25.0, 40.0),
    ("2", 5, "N", "S", 0, WAITING_LINK, 0.0, None, 0.0),
    ("0", 5, "E", "W", 5, "EW", 250.0, None, 10.0),
    ("1", 5, "E", "W", 5, "EW", 225.0, 25.0, 20.0),
    ("3", 5, "E", "W", 5, "EW", 0.0, 225.0, 48.0),
    ("2", 5, "N", "S", 5, "NS", 0.0, None, 30.0),
    ("2", 5, "N", "S", 7, "NS", 60.0, None, 30.0),
    ("2", 5, "N", "S", 15, "NS", 300.0, None, NAN),
    ("4", 5, "S", "N", 15, None, 0.0, None, 5.0),
    ("0", 5, "E", "W", 3600, "EW", 0.0, None, 99.0),
]


def edges(min_count_edge: tuple, max_speed_edge: tuple) -> dict:
    return {
        "min_vcount_edge": dict(zip(("link", "vcount"), min_count_edge, strict=True)),
        "max_vspeed_edge": dict(zip(("link", "vspeed"), max_speed_edge, strict=True)),
    }


@pytest.fixture(scope="module")
def split_stats(spark, tmp_path_factory):
    """Return the stored statistics after ingesting two batches that split a (time, link) group."""
    base_dir = tmp_path_factory.mktemp("split")
    topic = FolderTopic(f"{base_dir}/topic")
    destination = Destination.under(str(base_dir))
    for batch in (TRAJECTORY_ROWS[:5], TRAJECTORY_ROWS[5:]):
        publish(create_df(spark, "trajectories", batch), topic, START)
        ingest(spark, topic, destination)
    return destination.stats.read(spark)


@pytest.mark.parametrize("job", [json_encode, topic_publish])
def test_messages_have_all_fields_and_no_nan(spark, tmp_path, job):
    data_dir = append_rows(tmp_path, "trajectories", TRAJECTORY_ROWS)
    messages = [
        json.loads(text) for (text,) in collect_rows(job(spark, data_dir, start=START))
    ]
    assert len(messages) == 8
    assert {tuple(message) for message in messages} == {POSITION_FIELDS}
    values = [tuple(message.values()) for message in messages]
    assert ("2", "N", "S", "01/02/2024 00:00:10", "NS", 300.0, None, None) in values


def test_publish_rejects_invalid_input_but_allows_missing_platoon_size(spark, tmp_path):
    trajectories_df = create_df(spark, "trajectories", TRAJECTORY_ROWS)
    topic = FolderTopic(str(tmp_path))
    with pytest.raises(ValueError, match="'link'"):
        publish(trajectories_df.drop("link"), topic)
    with pytest.raises(ValueError, match="step"):
        publish(trajectories_df, topic, step=0)
    publish(trajectories_df.drop("dn"), topic, step=7, duration=8)
    publish(trajectories_df, topic, step=15, duration=16)
    assert (
        topic.read(spark).select("msg_partition", "msg_offset").distinct().count()
        == 3 + 4
    )


def test_empty_snapshots_are_included(spark):
    sizes_df = build_snapshots(
        create_df(spark, "trajectories", TRAJECTORY_ROWS), 20
    ).select("time", "snapshot_size")
    assert_same_rows(sizes_df, [(0, 3)] * 3 + [(5, 4)] * 4 + [(10, 0)] + [(15, 2)] * 2)


def test_rows_are_numbered_in_tick_order(spark, awkward_data, tmp_path):
    source_df = spark.read.parquet(f"{awkward_data}/trajectories.parquet")
    numbered_rows = sorted(collect_rows(normalize_trajectories(spark, awkward_data)))
    assert [row[0] for row in numbered_rows] == list(range(1, source_df.count() + 1))
    assert [row[4] for row in numbered_rows] == sorted(row[4] for row in numbered_rows)
    assert_same_rows(
        [row[1:] for row in numbered_rows], collect_rows(source_df.drop("dn"))
    )
    assert save_in_tick_order(source_df.limit(0), str(tmp_path)).isEmpty()


def test_merged_partial_aggregates_match_full_run_statistics(split_stats):
    assert_same_rows(
        merge_statistics(split_stats, "time", "link"),
        [
            ("31/01/2024 23:59:55", "EW", 2, 45.0),
            ("01/02/2024 00:00:00", "EW", 3, 26.0),
            ("01/02/2024 00:00:00", "NS", 1, 30.0),
            ("01/02/2024 00:00:10", "NS", 1, None),
            ("01/02/2024 00:00:10", None, 1, 5.0),
        ],
    )


def test_report_selects_partial_aggregate_only_without_merge(split_stats):
    assert fetch_report(split_stats, *HALF_YEAR) == edges(("EW", 1), ("EW", 48.0))
    assert fetch_report(split_stats, *HALF_YEAR, merge=True) == edges(
        ("NS", 1), ("EW", 45.0)
    )


def test_string_timestamp_comparison_excludes_end_of_january(split_stats):
    report = fetch_report(split_stats, *HALF_YEAR, merge=True, as_text=True)
    assert report == edges(("NS", 1), ("NS", 30.0))


def test_range_without_speeds_has_no_fastest_link(split_stats):
    last_timestamp = "01/02/2024 00:00:10"
    report = fetch_report(
        split_stats.filter("link = 'NS'"), last_timestamp, last_timestamp
    )
    assert report == {
        "min_vcount_edge": {"link": "NS", "vcount": 1},
        "max_vspeed_edge": None,
    }


def test_fetch_report_rejects_invalid_input(split_stats):
    with pytest.raises(ValueError, match="no link statistics"):
        fetch_report(split_stats, *reversed(HALF_YEAR))
    with pytest.raises(ValueError, match="no real moment"):
        fetch_report(split_stats, "31/02/2024 00:00:00", HALF_YEAR[1])
    with pytest.raises(ValueError, match="'vspeed'"):
        fetch_report(split_stats.drop("vspeed"), *HALF_YEAR)


def test_publish_ingest_and_report_end_to_end(spark, tmp_path):
    topic = FolderTopic(f"{tmp_path}/topic")
    destination = Destination.under(str(tmp_path))
    report_df = publish_ingest_and_report(
        create_df(spark, "trajectories", TRAJECTORY_ROWS),
        topic,
        destination,
        START,
        *HALF_YEAR,
    )
    assert collect_rows(report_df) == [
        ("NS", timestamp_at(3600), 1, "EW", timestamp_at(3595), 45.0, 5)
    ]


@pytest.mark.parametrize("merge", [False, True])
def test_report_includes_legacy_rows_in_mixed_store(spark, merge):
    legacy_row = (
        timestamp_string_at(0),
        "old",
        1,
        30.0,
        None,
        None,
        timestamp_at(0),
        None,
        None,
    )
    ingested_row = (
        timestamp_string_at(5),
        "new",
        2,
        10.0,
        20.0,
        2,
        timestamp_at(5),
        timestamp_at(5),
        timestamp_at(5).date(),
    )
    stats_df = create_df(spark, STATS_STORE_SCHEMA, [legacy_row, ingested_row])
    assert fetch_report(stats_df, *HALF_YEAR, merge=merge) == {
        "min_vcount_edge": {"link": "old", "vcount": 1},
        "max_vspeed_edge": {"link": "old", "vspeed": 30.0},
    }
