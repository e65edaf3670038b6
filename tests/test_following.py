"""Lead vehicle lookup uses few shuffles and splits skewed links across tasks."""

import random

import pytest
from support import (
    INF,
    NAN,
    append_rows,
    assert_matches_sql,
    assert_same_rows,
    create_df,
    measure_max_shuffle_read,
    make_road_link,
    collect_rows,
)

from roadbeat.catalog import get_expected_sql
from roadbeat.operators import partitions
from roadbeat.plans.trips.driving import find_closest_approaches, following_conflicts
from roadbeat.session import setting


def reading(
    name: str, t: int | None, link: str | None, x: float | None, v: float | None
) -> tuple:
    """Build a synthetic ``trajectories`` row."""
    return (name, 1, "A", "B", t, link, x, None, v)


def collect_closest_approaches(
    spark, rows: list[tuple], roads: list[tuple]
) -> list[tuple]:
    tables = create_df(spark, "trajectories", rows), create_df(
        spark, "road_links", roads
    )
    return collect_rows(find_closest_approaches(*tables))


def test_unskewed_data_uses_three_shuffles(spark, small_data, monkeypatch, capsys):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 1_000)
    following_conflicts(spark, small_data).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 3


@pytest.mark.parametrize("rows_per_task", [500_000, 24, 4], ids=["none", "some", "all"])
def test_edge_case_rows_have_same_leaders_at_any_skew_threshold(
    spark, monkeypatch, rows_per_task
):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", rows_per_task)
    rows = [
        *[reading("copied", 0, "AB", 0.0, 8.0)] * 2,
        reading("alike", 0, "AB", 0.0, 8.0),
        reading("slow", 0, "AB", -0.0, 1.0),
        *(reading("doubtful", 0, link, 5.0, 0.0) for link in ("AB", "BC")),
        *(reading("leader", 0, link, 10.0, 3.0) for link in ("AB", "ab")),
        reading("beside", 0, "AB", 10.0, 9.0),
        *(
            reading("faulty", 0, "AB", *values)
            for values in [(NAN, 1.0), (None, 1.0), (20.0, INF)]
        ),
        reading("timeless", None, "AB", 1.0, 2.0),
        reading("leader", None, "AB", 4.0, 1.0),
        reading("linkless", 5, None, 1.0, 1.0),
        reading("leader", 5, None, 3.0, 1.0),
    ]
    roads = [
        make_road_link("A", "B"),
        make_road_link("A", "B"),
        make_road_link("B", "C"),
        (None, *make_road_link("C", "D")[1:]),
    ]
    assert_same_rows(
        collect_closest_approaches(spark, rows, roads),
        [
            ("copied", "AB", 1, 1, 10.0, 2.0),
            ("alike", "AB", 1, 1, 10.0, 2.0),
            ("slow", "AB", 1, 0, 10.0, None),
            ("timeless", "AB", 1, 1, 3.0, 3.0),
            ("linkless", None, 1, 0, 2.0, None),
        ],
    )


def test_empty_input_has_no_conflicts(spark):
    assert collect_closest_approaches(spark, [], [make_road_link("A", "B")]) == []


def test_skewed_link_is_split_across_tasks(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 1_000)
    rng = random.Random(0)
    rows = [
        reading(str(i), t, "AB", float(rng.randrange(2_000)), float(rng.randrange(9)))
        for t, vehicle_count in {0: 6_000, 5: 50, 10: 50}.items()
        for i in range(vehicle_count)
    ]
    append_rows(tmp_path, "road_links", [make_road_link("A", "B")])
    data_dir = append_rows(tmp_path, "trajectories", rows)
    conflicts_df = following_conflicts(spark, data_dir)
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        assert (
            measure_max_shuffle_read(spark, lambda: collect_rows(conflicts_df)) <= 2_000
        )
    assert_matches_sql(conflicts_df, get_expected_sql(following_conflicts), data_dir)
