"""Models outperform naive baselines on held-out data, without target leakage."""

import itertools
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when
from support import (
    assert_same_rows,
    create_df,
    measure_max_shuffle_read,
    timestamp_at,
    make_road_link,
    collect_rows,
    query_rows,
    timestamp_string_at,
)

from roadbeat.functions.times import parse_bound, parse_time
from roadbeat.operators import partitions
from roadbeat.plans.models import (
    fitting,
    imputation,
    link_forecasts,
    link_kinds,
    trip_times,
)
from roadbeat.sources.tables import read_tables


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def mean_absolute_error(predicted, actual: pd.Series) -> float:
    return (predicted - actual).abs().mean()


def test_speed_forecast_beats_persistence_baseline_and_ignores_future_rows(spark, data):
    forecasts_df = link_forecasts.forecast_link_speed(spark, data)
    assert_same_rows(
        forecasts_df.drop("predicted_speed"),
        query_rows(
            data,
            """SELECT now.link, now.minute_start, now.speed, next.speed FROM minute_speeds now
            LEFT JOIN minute_speeds next
                ON next.link = now.link AND next.minute_start = now.minute_start + INTERVAL 1 MINUTE
            WHERE now.minute_start >= '2024-03-01'""",
        ),
    )
    pdf = to_pandas(forecasts_df)
    assert pdf.predicted_speed.between(0, 100).all()
    actual = pdf.next_speed
    assert mean_absolute_error(
        pdf.predicted_speed, actual
    ) < 0.97 * mean_absolute_error(pdf.current_speed, actual)

    stats_df, roads_df = read_tables(spark, data, "link_stats", "road_links")
    split_time = pdf.minute_start.sort_values().iloc[len(pdf) // 2].to_pydatetime()
    history_df = stats_df.where(parse_time("time") < split_time)
    recomputed_df = link_forecasts.forecast_speeds(
        history_df, roads_df, link_forecasts.DEFAULT_CUTOFF
    )
    assert_same_rows(
        recomputed_df.drop("next_speed"),
        collect_rows(
            forecasts_df.where(col("minute_start") < split_time).drop("next_speed")
        ),
    )


def test_congestion_model_meets_auc_threshold_and_beats_constant_baseline(spark, data):
    pdf = to_pandas(link_forecasts.predict_congestion(spark, data))
    assert pdf.probability.between(0, 1).all()
    labelled_pdf = pdf.dropna()
    labels = labelled_pdf.congested_next.astype(bool)
    probs = labelled_pdf.probability
    assert (
        probs[labels].to_numpy()[:, None] > probs[~labels].to_numpy()
    ).mean() >= 0.75
    assert ((probs - labels) ** 2).mean() < labels.astype(float).var(ddof=0)


def test_congestion_label_uses_next_minute_without_leakage(spark, data):
    predictions_df = link_forecasts.predict_congestion(spark, data)
    assert_same_rows(
        predictions_df.drop("probability"),
        query_rows(
            data,
            """SELECT now.link, now.minute_start, next.speed < road.free_flow_speed / 2
            FROM minute_speeds now JOIN road_links road ON road.link = now.link
            LEFT JOIN minute_speeds next
                ON next.link = now.link AND next.minute_start = now.minute_start + INTERVAL 1 MINUTE
            WHERE now.minute_start >= '2024-03-01'""",
        ),
    )
    stats_df, roads_df = read_tables(spark, data, "link_stats", "road_links")
    minute_starts = to_pandas(predictions_df).minute_start.sort_values()
    split_time = minute_starts.iloc[len(minute_starts) // 2].to_pydatetime()
    speed_zeroed_after_split = when(
        parse_time("time") < split_time, col("vspeed")
    ).otherwise(0)
    perturbed_df = stats_df.withColumn("vspeed", speed_zeroed_after_split)
    recomputed_df = link_forecasts.forecast_congestion_probability(
        perturbed_df, roads_df, link_forecasts.DEFAULT_CUTOFF
    )
    is_before_split = col("minute_start") < split_time
    assert_same_rows(
        recomputed_df.where(is_before_split).drop("congested_next"),
        collect_rows(predictions_df.where(is_before_split).drop("congested_next")),
    )


def test_usual_speed_ratio_uses_full_link_history(spark):
    speeds = [4.0] * 100 + [20.0] * 200
    rows = [
        (0, timestamp_at(0), timestamp_string_at(day * 86_400), "AB", 1, v)
        for day, v in enumerate(speeds)
    ]
    minutes_df = link_forecasts.link_minutes(
        create_df(spark, "link_stats", rows),
        create_df(spark, "road_links", [make_road_link("A", "B")]),
    )
    expected = (np.cumsum(speeds) / 20 + 1.5) / (np.arange(len(speeds)) + 3)
    assert to_pandas(
        minutes_df.orderBy("second")
    ).usual_ratio.to_numpy() == pytest.approx(expected)


def test_model_fitting_handles_tiny_training_sets(spark):
    df = create_df(spark, "x DOUBLE, y DOUBLE", [(1.0, 3.0), (2.0, 5.0)])
    features = {"x": col("x"), "twice": 2 * col("x"), "constant": lit(1.0)}
    prediction = fitting.fit_linear_regression(df, features, col("y"))
    assert [y for (y,) in collect_rows(df.select(prediction))] == pytest.approx(
        [3.0, 5.0], abs=0.01
    )
    single_sample_prediction = fitting.fit_linear_regression(
        df.where("x = 1"), features, col("y")
    )
    assert collect_rows(df.select(single_sample_prediction)) == [(3.0,), (3.0,)]
    probability = fitting.fit_logistic_regression(df, features, col("y") > 4)
    (low,), (high,) = collect_rows(df.select(probability))
    assert low < 0.5 < high
    assert fitting.fit_linear_regression(df.where("x < 0"), features, col("y")) is None


def test_trip_time_model_beats_median_baseline_and_ignores_future_rows(spark, data):
    predictions_df = trip_times.predict_trip_time(spark, data)
    trips_sql = """SELECT name, orig, dest, min(t) AS depart_t, max(t) AS last_t,
            CASE WHEN max(t) = max(t) FILTER (to_node = dest) THEN max(t) - min(t) END AS seconds
        FROM trajectories JOIN road_links USING (link) WHERE dest IS NOT NULL GROUP BY ALL"""
    assert_same_rows(
        predictions_df.drop("predicted_seconds"),
        query_rows(
            data, f"SELECT * EXCLUDE last_t FROM ({trips_sql}) WHERE depart_t >= 1800"
        ),
    )
    [(median,)] = query_rows(
        data, f"SELECT median(seconds) FROM ({trips_sql}) WHERE last_t < 1800"
    )
    pdf = to_pandas(predictions_df)
    assert pdf.predicted_seconds.between(0, 3600).all()
    actual = pdf.actual_seconds
    assert mean_absolute_error(
        pdf.predicted_seconds, actual
    ) < 0.9 * mean_absolute_error(median, actual)

    trajectories_df, *network_dfs = read_tables(
        spark, data, "trajectories", "road_links", "road_nodes"
    )
    recomputed_df = trip_times.predict_durations(
        trajectories_df.where("t <= 1900"), *network_dfs, cutoff=1800
    )
    assert_same_rows(
        recomputed_df.drop("actual_seconds"),
        collect_rows(predictions_df.where("depart_t <= 1900").drop("actual_seconds")),
    )


def test_speed_imputation_beats_mean_baseline_without_leakage(spark, data):
    imputed_df = imputation.impute_speeds(spark, data)
    assert_same_rows(
        imputed_df.select("doc_id", "imputed"),
        query_rows(
            data,
            """SELECT doc_id, NOT coalesce(isfinite(speed) AND speed >= 0, false)
            FROM raw SEMI JOIN road_links USING (link) WHERE event_time >= '2024-02-01'""",
        ),
    )
    pdf = to_pandas(imputed_df)
    assert pdf.estimate.between(0, 100).all()
    assert (pdf.filled_speed == pdf.estimate)[pdf.imputed].all()
    actual = pdf.filled_speed[~pdf.imputed]
    assert mean_absolute_error(pdf.estimate, actual) < 0.5 * mean_absolute_error(
        actual.mean(), actual
    )

    raw_df, roads_df = read_tables(spark, data, "raw_positions", "road_links")
    is_training = parse_time("time") < parse_bound(imputation.DEFAULT_CUTOFF)
    masked_df = raw_df.withColumn("speed", when(is_training, col("speed")))
    assert_same_rows(
        imputation.fill_speeds(masked_df, roads_df, imputation.DEFAULT_CUTOFF),
        [
            (doc_id, True, estimate, estimate)
            for doc_id, _, estimate, _ in collect_rows(imputed_df)
        ],
    )


@pytest.mark.parametrize(
    ("job", "cutoff"),
    [
        (link_forecasts.forecast_link_speed, "1/1/2000 0:00:00"),
        (link_forecasts.predict_congestion, "1/1/2000 0:00:00"),
        (imputation.impute_speeds, "1/1/2000 0:00:00"),
        (trip_times.predict_trip_time, -1000),
    ],
)
def test_edge_case_rows_get_predictions_without_training_data(
    spark, awkward_data, job, cutoff
):
    predictions = [row[-1] for row in collect_rows(job(spark, awkward_data, cutoff))]
    assert predictions and all(0 <= prediction < math.inf for prediction in predictions)


def within_cluster_sum_of_squares(points: np.ndarray, labels: np.ndarray) -> float:
    clusters = (points[labels == label] for label in set(labels))
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


def test_k_means_matches_brute_force_optimum(spark):
    points = np.random.default_rng(3).random((8, 2))
    profiles_df = create_df(
        spark, "speed_ratio DOUBLE, stopped_share DOUBLE", points.tolist()
    )
    clustered = np.array(collect_rows(link_kinds.k_means(profiles_df, 3)))
    min_wcss = min(
        within_cluster_sum_of_squares(points, np.array(labels))
        for labels in itertools.product(range(3), repeat=8)
    )
    assert within_cluster_sum_of_squares(
        clustered[:, :2], clustered[:, 2]
    ) == pytest.approx(min_wcss)


@pytest.mark.parametrize(
    "ratios", [[], [0.5, 0.5], [0.5, 0.5001, 0.5002, 0.5003, 0.5003]]
)
def test_k_means_assigns_one_cluster_per_distinct_profile_up_to_k(spark, ratios):
    points = [(ratio, 0.0) for ratio in ratios]
    profiles_df = create_df(spark, "speed_ratio DOUBLE, stopped_share DOUBLE", points)
    assert_same_rows(
        link_kinds.k_means(profiles_df, 4),
        [(ratio, 0.0, sorted(set(ratios)).index(ratio)) for ratio in ratios],
    )


def test_every_link_is_assigned_to_nearest_centroid(spark, data):
    clusters_df = link_kinds.cluster_links(spark, data)
    assert_same_rows(
        clusters_df.drop("cluster"),
        query_rows(
            data,
            """SELECT link, avg(least(v / free_flow_speed, 1)), avg((v < 1)::INT)
            FROM trajectories JOIN road_links USING (link) WHERE isfinite(v) AND v >= 0
            GROUP BY link HAVING count(*) >= 20""",
        ),
    )
    pdf = to_pandas(clusters_df)
    points = pdf[["speed_ratio", "stopped_share"]]
    centroids = points.groupby(pdf.cluster).mean()
    assert (
        list(centroids.index) == [0, 1, 2, 3]
        and centroids.speed_ratio.is_monotonic_increasing
    )
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert (distances[pdf.index, pdf.cluster] <= distances.min(axis=1) + 0.02).all()


def test_imputation_shuffle_read_per_task_is_bounded(spark, monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 1_000, raising=False)
    readings = [
        (
            str(name),
            "A",
            "B",
            timestamp_string_at(start + 5 * step),
            "AB",
            50.0 * step,
            None,
            10.0,
        )
        for name, start, step in itertools.product(range(200), (100, 4000), range(10))
    ]
    raw_df = create_df(
        spark,
        "raw_positions",
        [(n, timestamp_at(0), *row) for n, row in enumerate(readings)],
    )
    roads_df = create_df(spark, "road_links", [make_road_link("A", "B")])
    estimates = []

    def impute():
        estimates.extend(
            imputation.fill_speeds(
                raw_df, roads_df, imputation.DEFAULT_CUTOFF
            ).collect()
        )

    assert measure_max_shuffle_read(spark, impute) <= 1_000
    assert [row.estimate for row in estimates] == pytest.approx([10.0] * 2_000)
