"""Jobs can read the stores written by ingestion as input tables in a data directory."""

import json

import pytest
from support import (
    append_rows,
    as_messages,
    assert_same_rows,
    timestamp_at,
    make_road_link,
    timestamp_string_at,
)

from roadbeat.catalog import get_all_jobs
from roadbeat.schemas import RAW_STORE_SCHEMA, STATS_STORE_SCHEMA
from roadbeat.sources.stores import ParquetStore
from roadbeat.sources.topics import open_position_topic
from roadbeat.streaming.ingest import Destination, ingest

# A vehicle is stationary across midnight, then moves; a later batch corrects its last reading.
STATIONARY_READINGS = [("AB", second, 0.0) for second in range(3560, 3640, 5)]
BATCHES = [[*STATIONARY_READINGS, ("AB", 3640, 5.0)], [("BC", 3640, 7.0)]]

EXPECTED = {
    "dedupe_raw_store": ("copies > 1", ["link", "speed"], [("BC", 7.0)]),
    "migrate_raw_store": ("speed > 0", ["doc_id.msg_offset"], [(16,), (17,)]),
    "reconcile_stores": ("true", ["time"], []),
    "link_speed_anomalies": ("true", ["time"], []),
    "link_report": ("true", ["max_link", "rows_in_range"], [("BC", 18)]),
    "link_report_daily": ("true", ["row_count"], [(8,), (10,)]),
    "detect_incidents": ("true", ["link", "seconds"], [("AB", 75)]),
    "stream_latest_positions": ("true", ["link", "updates"], [("BC", 18)]),
    "stream_link_changes": (
        "true",
        ["event_time", "to_link"],
        [(timestamp_at(3640), "BC")],
    ),
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    base_dir = tmp_path_factory.mktemp("ingested")
    dest = Destination(
        ParquetStore(f"{base_dir}/raw_positions.parquet", RAW_STORE_SCHEMA),
        ParquetStore(f"{base_dir}/link_stats.parquet", STATS_STORE_SCHEMA),
        f"{base_dir}/checkpoint",
    )
    for first_offset, batch in zip((0, len(BATCHES[0])), BATCHES, strict=True):
        payloads = (
            {
                "name": "a",
                "time": timestamp_string_at(second),
                "link": link,
                "position": 9,
                "speed": speed,
            }
            for link, second, speed in batch
        )
        append_rows(
            base_dir,
            "position_messages",
            as_messages(map(json.dumps, payloads), first_offset),
        )
        ingest(spark, open_position_topic(str(base_dir)), dest)
    append_rows(base_dir, "road_nodes", [])
    return append_rows(
        base_dir, "road_links", [make_road_link("A", "B"), make_road_link("B", "C")]
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(spark, data_dir, name):
    condition, columns, expected_rows = EXPECTED[name]
    assert_same_rows(
        get_all_jobs()[name](spark, data_dir).filter(condition).select(*columns),
        expected_rows,
    )
