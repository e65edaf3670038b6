"""Sketches, samples and simplified trajectories stay within their error bounds."""

import itertools
import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit
from support import (
    assert_same_rows,
    create_df,
    collect_rows,
    query_rows,
    read_table_rows,
    timestamp_string_at,
)

from roadbeat.plans.stores import sketches
from roadbeat.plans.trips.archive import (
    compress_trajectories,
    sample_vehicles_by_origin,
    sample_vehicles,
    simplify_trajectories,
)
from roadbeat.sources.tables import read_table


def test_vehicle_counts_are_exact_at_low_cardinality(spark, awkward_data):
    exact_counts_sql = """SELECT ['day', 'link', NULL, 'total'][grouping(link, day) + 1], link, day,
            count(*), count(DISTINCT name)
        FROM (SELECT *, event_time::DATE AS day FROM raw)
        WHERE name IS NOT NULL AND link IS NOT NULL AND day IS NOT NULL
        GROUP BY ROLLUP (link, day)"""
    assert_same_rows(
        sketches.approx_link_vehicles(spark, awkward_data),
        query_rows(awkward_data, exact_counts_sql),
    )


def test_vehicle_counts_are_within_tolerance_at_high_cardinality(spark):
    name = (col("id") % 100_000).cast("string").alias("name")
    constant_columns = {"link": lit("A"), "time": lit(timestamp_string_at(0))}
    raw_df = spark.range(200_000).select(name).withColumns(constant_columns)
    for *_, row_count, vehicle_count in collect_rows(
        sketches.estimate_distinct_vehicles(raw_df)
    ):
        assert row_count == 200_000 and vehicle_count == pytest.approx(
            100_000, rel=0.05
        )


def test_speed_quantile_rank_error_is_within_one_percent(spark, data):
    valid_filter = "link IS NOT NULL AND isfinite(speed) AND speed >= 0"
    speeds_by_link = dict(
        query_rows(
            data,
            f"SELECT link, list(speed) FROM raw WHERE {valid_filter} GROUP BY link",
        )
    )
    actual = collect_rows(sketches.approx_speed_quantiles(spark, data))
    assert len(actual) == len(speeds_by_link)
    for link, reading_count, max_speed, *estimates in actual:
        speeds = speeds_by_link[link]
        assert (reading_count, max_speed) == (len(speeds), max(speeds))
        for quantile, estimate in zip((0.15, 0.5, 0.85), estimates, strict=True):
            assert estimate in speeds
            assert (
                sum(speed < estimate for speed in speeds)
                <= (quantile + 0.01) * reading_count
            )
            assert (
                sum(speed <= estimate for speed in speeds)
                >= (quantile - 0.01) * reading_count
            )


def test_stratified_sample_meets_origin_quotas_with_complete_trajectories(
    spark, data, tmp_path
):
    rows = read_table_rows(data, "trajectories")
    reading_counts = Counter((row[2], row[0]) for row in rows)
    vehicle_counts = Counter(orig for orig, _ in reading_counts)
    quotas = {orig: math.ceil(count / 10) for orig, count in vehicle_counts.items()}
    sampled_rows = collect_rows(sample_vehicles(spark, data, str(tmp_path)))
    assert Counter(orig for orig, *_ in sampled_rows) == quotas
    sampled_keys = {row[:2] for row in sampled_rows}
    weights = {
        orig: (count, count / quotas[orig]) for orig, count in vehicle_counts.items()
    }
    assert_same_rows(
        sampled_rows,
        [(*key, *weights[key[0]], reading_counts[key]) for key in sampled_keys],
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/sample/trajectories"),
        [row for row in rows if (row[2], row[0]) in sampled_keys],
    )


def test_sample_depends_on_seed_but_not_duplicates_or_partitioning(spark, awkward_data):
    def sample_names(df, seed):
        return set(collect_rows(sample_vehicles_by_origin(df, 4, seed).select("name")))

    df = read_table(spark, awkward_data, "trajectories")
    assert (
        sample_names(df, 1)
        == sample_names(df.union(df).repartition(5), 1)
        != sample_names(df, 2)
    )


def is_segment_within_tolerance(readings: list[tuple], first: int, last: int) -> bool:
    (t0, x0), (t1, x1) = readings[first], readings[last]
    errors = (
        x0 + (x1 - x0) * (t - t0) / (t1 - t0) - x for t, x in readings[first:last]
    )
    return all(abs(error) <= 10 for error in errors)


def count_min_required_readings(readings: list[tuple]) -> int:
    min_counts = [1]
    for last in range(1, len(readings)):
        min_counts.append(
            1
            + min(
                min_counts[i]
                for i in range(last)
                if is_segment_within_tolerance(readings, i, last)
            )
        )
    return min_counts[-1]


def test_compression_is_near_optimal_and_within_tolerance(spark, awkward_data):
    unambiguous_sql = """SELECT name, t, min(link), min(x) FROM departed WHERE isfinite(x) AND link IS NOT NULL
        GROUP BY name, t HAVING count(DISTINCT (link, x)) = 1"""
    readings = sorted(query_rows(awkward_data, unambiguous_sql))
    compressed_rows = collect_rows(compress_trajectories(spark, awkward_data))
    assert len(set(compressed_rows) & set(readings)) == len(compressed_rows)
    min_required, compressed_rows = 0, set(compressed_rows)
    for _, rows in itertools.groupby(readings, lambda row: (row[0], row[2])):
        visit = list(rows)
        points = [(t, x) for _, t, _, x in visit]
        retained_indices = [i for i, row in enumerate(visit) if row in compressed_rows]
        assert (retained_indices[0], retained_indices[-1]) == (0, len(visit) - 1)
        assert all(
            is_segment_within_tolerance(points, *segment)
            for segment in itertools.pairwise(retained_indices)
        )
        min_required += count_min_required_readings(points)
    assert len(compressed_rows) <= 1.02 * min_required


@pytest.mark.parametrize("step", [5, 600])
def test_vehicle_parked_for_two_days_simplifies_to_two_readings(spark, step):
    end = 2 * 86_400
    ticks = range(0, end + 1, step)
    parked_rows = [
        ("p", 1, "A", "C", t, "AB", 50 + t % 7 / 2, None, 0.0) for t in ticks
    ]
    moving_rows = [
        ("p", 1, "A", "C", end + t, "BC", 2.0 * t, None, 2.0) for t in (5, 10, 15)
    ]
    simplified_df = simplify_trajectories(
        create_df(spark, "trajectories", parked_rows + moving_rows), tolerance=10.0
    )
    assert_same_rows(
        simplified_df.select("t", "link"),
        [(0, "AB"), (end, "AB"), (end + 5, "BC"), (end + 15, "BC")],
    )


@pytest.mark.parametrize("count, step", [(999, 5), (1001, 5), (1001, 600)])
def test_jitter_just_within_tolerance_is_dropped_at_any_visit_length(
    spark, count, step
):
    points = ((i * step, 100 + 9.5 * (i % 2)) for i in range(count))
    rows = [("p", 1, "A", "C", t, "AB", x, None, 0.0) for t, x in points]
    simplified_df = simplify_trajectories(
        create_df(spark, "trajectories", rows), tolerance=10.0, stretch_readings=100
    )
    assert_same_rows(simplified_df.select("t"), [(0,), ((count - 1) * step,)])


def test_simplification_is_near_optimal_for_multi_chunk_visit(spark):
    rng = random.Random(0)
    positions = itertools.accumulate(rng.gauss(0, 4) for _ in range(600))
    points = [(600 * i, x) for i, x in enumerate(positions)]
    rows = [("p", 1, "A", "C", t, "AB", x, None, 0.0) for t, x in points]
    simplified_df = simplify_trajectories(
        create_df(spark, "trajectories", rows), tolerance=10.0, stretch_readings=150
    )
    retained_indices = sorted(
        t // 600 for (t,) in collect_rows(simplified_df.select("t"))
    )
    assert (retained_indices[0], retained_indices[-1]) == (0, 599) and len(
        retained_indices
    ) <= count_min_required_readings(points) + 3
    assert all(
        is_segment_within_tolerance(points, *segment)
        for segment in itertools.pairwise(retained_indices)
    )
