"""Test operators that split each key into slices against plain Python loops over all its rows."""

import itertools
import math
import random
import statistics

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from support import assert_same_rows, create_df

from roadbeat.operators.joins import null_safe_join
from roadbeat.operators.quantiles import compute_histogram, median, compute_percentiles
from roadbeat.operators.ranges import aggregate_ranges
from roadbeat.operators.sequences import (
    with_bounded_window,
    runs,
    slice_index,
    with_following,
    with_previous,
    with_previous_within,
    with_running_total,
)

SCHEMA = "key STRING, t BIGINT, state STRING, amount BIGINT"


@pytest.fixture(scope="module")
def series() -> dict[str | None, list[tuple]]:
    """Return time-ordered rows per key, with gaps that produce empty and single-row slices."""
    rng = random.Random(0)
    rows_by_key = {}
    for key, size in {"hot": 400, "some": 60, None: 30, "single": 1}.items():
        time_deltas = rng.choices(
            [1, 100, 101, 900, 3600, 9000], [5, 5, 2, 4, 1, 1], k=size
        )
        state, rows_by_key[key] = "a", []
        for t in itertools.accumulate(time_deltas, initial=-8000):
            state = rng.choice(["a", "b", None]) if rng.random() < 0.2 else state
            rows_by_key[key].append((key, t, state, rng.randrange(-3, 9)))
        rows_by_key[key].pop()
    return rows_by_key


@pytest.fixture(scope="module")
def rows(spark, series):
    return create_df(spark, SCHEMA, itertools.chain(*series.values()))


def test_previous_row(rows, series):
    state_changed = ~col("state").eqNullSafe(col("previous.state"))
    result_df = with_previous(rows, ["key"], "t", ["t", "state"], keep=state_changed)
    assert_same_rows(
        result_df.select("key", "t", "previous.t"),
        [
            (key, row[1], prev_row[1])
            for key, key_rows in series.items()
            for prev_row, row in itertools.pairwise([(None,) * 4, *key_rows])
            if prev_row[2] != row[2]
        ],
    )


def test_following_row(rows, series):
    assert_same_rows(
        with_following(rows, ["key"], "t", ["t"]).select("key", "t", "following.t"),
        [
            (key, row[1], next_row[1])
            for key, key_rows in series.items()
            for row, next_row in itertools.pairwise([*key_rows, (None, None)])
        ],
    )


def test_running_total(rows, series):
    result_df = with_running_total(
        rows, ["key"], ["t"], slice_index("t"), "total", col("amount")
    )
    assert_same_rows(
        result_df.select("key", "t", "total"),
        [
            (key, row[1], total)
            for key, key_rows in series.items()
            for row, total in zip(
                key_rows, itertools.accumulate(row[3] for row in key_rows), strict=True
            )
        ],
    )


def test_previous_row_within_lookback(rows, series):
    assert_same_rows(
        with_previous_within(rows, ["key"], "t", ["t"], reach=900).select(
            "key", "t", "previous.t"
        ),
        [
            (key, row[1], prev_row[1] if row[1] - prev_row[1] <= 900 else None)
            for key, key_rows in series.items()
            for prev_row, row in itertools.pairwise([(None, -math.inf), *key_rows])
        ],
    )


@pytest.mark.parametrize(("back", "ahead"), [(100, 0), (5000, 0), (900, 3600)])
def test_bounded_window(rows, series, back, ahead):
    def build_window_columns(window):
        return {"total": F.sum("amount").over(window.rangeBetween(-back, ahead))}

    result_df = with_bounded_window(
        rows, ["key"], "t", build_window_columns, back=back, ahead=ahead
    )
    assert_same_rows(
        result_df.select("key", "t", "total"),
        [
            (key, t, sum(row[3] for row in key_rows if t - back <= row[1] <= t + ahead))
            for key, key_rows in series.items()
            for _, t, *_ in key_rows
        ],
    )


@pytest.mark.parametrize("max_gap", [100, 3600, None])
def test_runs_split_on_state_change_or_gap(rows, series, max_gap):
    expected = []
    for key, key_rows in series.items():
        groups = [key_rows[:1]]
        for prev_row, row in itertools.pairwise(key_rows):
            if prev_row[2] != row[2] or row[1] - prev_row[1] > (max_gap or math.inf):
                groups.append([])
            groups[-1].append(row)
        for run in groups:
            expected.append(
                (key, run[0][2], run[0][1], run[-1][1], sum(row[3] for row in run))
            )
    result_df = runs(
        rows, ["key"], "t", same=["state"], max_gap=max_gap, measures={"amount": F.sum}
    )
    assert_same_rows(
        result_df.select("key", "state", "first", "last", "amount"), expected
    )


def test_exact_percentiles_and_medians(spark):
    rng = random.Random(1)
    values_by_key = {
        "wide": [rng.choice([-1, 1]) * 10 ** rng.uniform(-9, 9) for _ in range(501)],
        "narrow": [7 + rng.randrange(50) * 1e-5 for _ in range(200)],
        "two": [0.0, 3.0],
        "one": [-4.0],
    }
    rows = [(key, value) for key, values in values_by_key.items() for value in values]
    histogram_df = compute_histogram(
        create_df(spark, "key STRING, value DOUBLE", rows), ["key"], "value"
    )
    percentiles = {"p1": 1, "p50": 50, "p95": 95, "p100": 100}
    assert_same_rows(
        compute_percentiles(histogram_df, ["key"], "value", percentiles),
        [
            (
                key,
                len(values),
                *(
                    sorted(values)[-(-len(values) * p // 100) - 1]
                    for p in percentiles.values()
                ),
            )
            for key, values in values_by_key.items()
        ],
    )
    assert_same_rows(
        median(histogram_df, ["key"], "value", "median"),
        [
            (key, len(values), statistics.median(values))
            for key, values in values_by_key.items()
        ],
    )


def test_aggregate_overlapping_ranges(spark):
    rng = random.Random(2)
    points = [
        rng.choice([-1, 1]) * rng.randrange(2 ** rng.randrange(20)) for _ in range(300)
    ]
    ranges = {
        tuple(sorted(rng.choices([*points, -256, 255, 4096], k=2))) for _ in range(200)
    }
    totals_df = aggregate_ranges(
        create_df(spark, "at BIGINT, points BIGINT", [(point, 1) for point in points]),
        create_df(spark, "low BIGINT, high BIGINT", [*ranges, *ranges, (2**20, 2**21)]),
        [],
        {"points": F.sum},
        bits=22,
    )
    range_counts = [
        (low, high, sum(low <= point <= high for point in points))
        for low, high in ranges
    ]
    assert_same_rows(totals_df, [row for row in range_counts if row[2]])


def test_null_safe_join_matches_null_keys(spark):
    df = create_df(spark, "key STRING", [("a",), ("a",), (None,), ("b",)])
    lookup_df = create_df(spark, "key STRING, label INT", [("a", 1), (None, 2)])
    assert_same_rows(
        null_safe_join(df, lookup_df, "key", "left"),
        [("a", 1), ("a", 1), (None, 2), ("b", None)],
    )
