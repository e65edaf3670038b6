"""Forecast each link's speed and congestion probability one minute ahead."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    lead,
    lit,
    log,
    log1p,
    pmod,
    unix_seconds,
    when,
)

from roadbeat.catalog import job
from roadbeat.functions.readings import is_congested, weighted_mean
from roadbeat.functions.times import MINUTE, parse_bound
from roadbeat.operators.link_stats import aggregate_road_minutes
from roadbeat.plans.models.fitting import (
    Features,
    fit_logistic_regression,
    fit_linear_regression,
)
from roadbeat.sources.tables import read_tables
from roadbeat.workspace import materialize

DEFAULT_CUTOFF = "01/03/2024 00:00:00"

# Speeds are normalized by the free-flow speed, so one model covers all links. Ratios above this
# are sensor spikes and are capped.
_MAX_SPEED_RATIO = 1.3

# Prior that shrinks a link's mean speed ratio towards a typical value while it has little history.
_PRIOR_SPEED_RATIO = 0.75
_PRIOR_WEIGHT = 2


def _capped_speed_ratio(speed_column: str) -> Column:
    ratio = col(speed_column) / col("free_flow_speed")
    return when(ratio > _MAX_SPEED_RATIO, _MAX_SPEED_RATIO).otherwise(ratio)


def link_minutes(stats: DataFrame, roads: DataFrame) -> DataFrame:
    """Return each link's features as of the end of each minute, with the ``next_speed`` label."""
    second_of_minute = pmod(unix_seconds("event_time"), MINUTE)
    recency_weight = col("vcount") * (second_of_minute + 1) ** 2
    agg_exprs = (
        (F.sum(col("vspeed") * recency_weight) / F.sum(recency_weight)).alias(
            "late_speed"
        ),
        F.max("vspeed").alias("top_speed"),
        F.min("vspeed").alias("low_speed"),
        weighted_mean(second_of_minute / MINUTE, "vcount").alias("traffic_centre"),
    )
    road_columns = ("free_flow_speed", "length", "number_of_lanes", "signal_group")
    minute_stats = aggregate_road_minutes(stats, roads, *road_columns, extras=agg_exprs)
    minute_stats = minute_stats.withColumn("second", unix_seconds("minute_start"))

    # Busy links cause no skew: each has at most one row per minute, about half a million a year.
    link_window = Window.partitionBy("link").orderBy("second")

    def get_speed_at_offset(offset: int) -> Column:
        is_contiguous = (
            lead("second", offset).over(link_window) == col("second") + offset * MINUTE
        )
        return when(is_contiguous, lead("speed", offset).over(link_window))

    ratio_sum_with_prior = (
        F.sum(_capped_speed_ratio("speed")).over(link_window)
        + _PRIOR_WEIGHT * _PRIOR_SPEED_RATIO
    )
    minute_stats = minute_stats.withColumns(
        {
            "previous_speed": coalesce(get_speed_at_offset(-1), "speed"),
            "next_speed": get_speed_at_offset(1),
            "usual_ratio": ratio_sum_with_prior
            / (count("*").over(link_window) + _PRIOR_WEIGHT),
        }
    )
    return materialize(minute_stats, "link-minutes")


def _build_features() -> Features:
    has_signal = isnotnull("signal_group").cast("double")
    lane_metres = col("length") * coalesce("number_of_lanes", lit(1))
    speed_columns = ("speed", "late_speed", "top_speed", "low_speed", "previous_speed")
    return {
        **{name: _capped_speed_ratio(name) for name in speed_columns},
        "usual_ratio": col("usual_ratio"),
        "traffic_centre": col("traffic_centre"),
        "crowding": log1p(100 * col("vcount") / lane_metres),
        "crossing_time": log(col("length") / col("free_flow_speed")),
        "signalled": has_signal,
        "late_speed_at_signal": has_signal * _capped_speed_ratio("late_speed"),
        "traffic_centre_at_signal": has_signal * col("traffic_centre"),
    }


def _train_test_split(
    minute_stats: DataFrame, cutoff: str
) -> tuple[DataFrame, DataFrame]:
    """Split into training rows whose label is known by ``cutoff`` and test rows from it onwards."""
    cutoff_seconds = int(parse_bound(cutoff).timestamp())
    is_label_known = col("second") + 2 * MINUTE <= cutoff_seconds
    return minute_stats.filter(is_label_known), minute_stats.filter(
        col("second") >= cutoff_seconds
    )


def forecast_speeds(stats: DataFrame, roads: DataFrame, cutoff: str) -> DataFrame:
    """Forecast next-minute speed per link and minute from ``cutoff`` on, training on earlier data.

    Falls back to the current speed (a persistence forecast) if there is no training data.
    """
    training, test = _train_test_split(link_minutes(stats, roads), cutoff)
    predicted_ratio = fit_linear_regression(
        training, _build_features(), _capped_speed_ratio("next_speed")
    )
    forecast = (
        col("speed")
        if predicted_ratio is None
        else predicted_ratio * col("free_flow_speed")
    )
    return test.select(
        "link",
        "minute_start",
        col("speed").alias("current_speed"),
        "next_speed",
        greatest(forecast, lit(0.0)).alias("predicted_speed"),
    )


def forecast_congestion_probability(
    stats: DataFrame, roads: DataFrame, cutoff: str
) -> DataFrame:
    """Forecast next-minute congestion probability from ``cutoff`` on, training on earlier data.

    Falls back to the relative shortfall from free-flow speed if the training set lacks a class.
    """
    training, test = _train_test_split(link_minutes(stats, roads), cutoff)
    probability = fit_logistic_regression(
        training, _build_features(), is_congested("next_speed")
    )
    if probability is None:
        probability = greatest(1 - _capped_speed_ratio("speed"), lit(0.0))
    return test.select(
        "link",
        "minute_start",
        is_congested("next_speed").alias("congested_next"),
        probability.alias("probability"),
    )


@job
def forecast_link_speed(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Forecast each link's speed one minute ahead, alongside the actual speed."""
    return forecast_speeds(
        *read_tables(spark, data_dir, "link_stats", "road_links"), cutoff
    )


@job
def predict_congestion(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict each link's next-minute congestion probability, alongside the actual outcome."""
    return forecast_congestion_probability(
        *read_tables(spark, data_dir, "link_stats", "road_links"), cutoff
    )
