"""Impute speeds from each vehicle's previous and next positions."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    try_divide,
    unix_seconds,
    when,
)

from roadbeat.catalog import job
from roadbeat.functions.readings import valid_reading_or_null
from roadbeat.functions.times import parse_bound
from roadbeat.operators.columns import filter_valid_event_time
from roadbeat.operators.partitions import estimate_shuffle_partitions
from roadbeat.operators.sequences import with_bounded_window
from roadbeat.operators.trajectories import join_roads
from roadbeat.plans.models.fitting import Features, fit_linear_regression
from roadbeat.sources.tables import read_tables

DEFAULT_CUTOFF = "01/02/2024 00:00:00"

# Readings further apart than this do not give a reliable speed estimate.
_WINDOW_SECONDS = 20

# A speed above this multiple of the free-flow speed indicates a faulty reading.
_MAX_SPEED_RATIO = 1.5

# Shuffle size multiplier: each reading is sorted in both directions, and the second sort also
# carries its neighbours.
_READING_WEIGHT = 2


def _with_adjacent_speeds(readings: DataFrame, num_partitions: int) -> DataFrame:
    """Add the vehicle's ``inbound`` and ``outbound`` speed to each reading in a single shuffle.

    If a vehicle has several valid positions in the same second, the last one stored is used.
    """
    road_columns = ("link", "from_node", "to_node", "length", "free_flow_speed")
    has_valid_position = isnotnull("name") & col("position").between(0, col("length"))
    epoch_seconds = col("second")

    def build_neighbour_columns(window: WindowSpec) -> dict[str, Column]:
        def get_nearest_position(
            sort_key: Column, frame_start: int, frame_end: int
        ) -> Column:
            position_struct = struct(
                sort_key.alias("order"), "doc_id", "second", "position", *road_columns
            )
            return F.max(when(has_valid_position, position_struct)).over(
                window.orderBy(sort_key).rangeBetween(frame_start, frame_end)
            )

        latest_position = get_nearest_position(
            epoch_seconds, Window.unboundedPreceding, Window.currentRow
        )
        return {
            "before": get_nearest_position(
                epoch_seconds, Window.unboundedPreceding, -1
            ),
            "here": when(latest_position["second"] == epoch_seconds, latest_position),
            "after": get_nearest_position(
                -epoch_seconds, Window.unboundedPreceding, -1
            ),
        }

    # Salt null vehicle names to avoid skew; those readings have no neighbours to look up.
    salted = readings.withColumn("loner", when(isnull("name"), col("doc_id")))
    window_bounds = {"back": _WINDOW_SECONDS, "ahead": _WINDOW_SECONDS}
    with_neighbours = with_bounded_window(
        salted,
        ["name", "loner"],
        "second",
        build_neighbour_columns,
        **window_bounds,
        tasks=num_partitions
    )
    return with_neighbours.withColumns(
        {
            "inbound": _speed_between(col("before"), col("here")),
            "outbound": _speed_between(col("here"), col("after")),
        }
    )


def _speed_between(start: Column, end: Column) -> Column:
    """Return the mean speed between positions on the same or adjacent links; null if implausible."""
    position_delta = end["position"].cast("double") - start["position"]
    metres = when(start["link"] == end["link"], position_delta).when(
        start["to_node"] == end["from_node"], position_delta + start["length"]
    )
    elapsed_seconds = end["second"] - start["second"]
    max_speed = _MAX_SPEED_RATIO * greatest(
        start["free_flow_speed"], end["free_flow_speed"]
    )
    speed = try_divide(metres, elapsed_seconds)
    return when(
        (elapsed_seconds <= _WINDOW_SECONDS) & speed.between(0, max_speed), speed
    )


def _build_features() -> Features:
    """Build separate features per speed source, zeroed when a more reliable source is available."""
    inbound = col("inbound")
    outbound = col("outbound")
    only_outbound = inbound.isNull() & outbound.isNotNull()
    both_missing = inbound.isNull() & outbound.isNull()
    is_following = coalesce(
        valid_reading_or_null("spacing") < 2 * col("free_flow_speed"), lit(False)
    )

    def zero_unless(condition: Column, value: Column) -> Column:
        return when(condition, value).otherwise(0.0)

    return {
        "inbound": coalesce(inbound, lit(0.0)),
        "outbound": zero_unless(only_outbound, outbound),
        "free_flow_beside_outbound": zero_unless(only_outbound, col("free_flow_speed")),
        "free_flow_alone": zero_unless(
            both_missing & ~is_following, col("free_flow_speed")
        ),
        "free_flow_when_following": zero_unless(
            both_missing & is_following, col("free_flow_speed")
        ),
    }


def fill_speeds(raw_positions: DataFrame, roads: DataFrame, cutoff: str) -> DataFrame:
    """Estimate the speed of each position from ``cutoff`` on, and impute missing or invalid speeds.

    Reported speeds are never used as features; those before the cutoff serve only as labels.
    """
    readings = filter_valid_event_time(
        join_roads(
            raw_positions, roads, "from_node", "to_node", "length", "free_flow_speed"
        )
    )
    readings = readings.withColumn("second", unix_seconds("event_time"))
    epoch_seconds = col("second")
    cutoff_seconds = int(parse_bound(cutoff).timestamp())
    num_partitions = estimate_shuffle_partitions(raw_positions, _READING_WEIGHT)
    training = _with_adjacent_speeds(
        readings.filter(epoch_seconds < cutoff_seconds + _WINDOW_SECONDS),
        num_partitions,
    )
    test = _with_adjacent_speeds(
        readings.filter(epoch_seconds >= cutoff_seconds - _WINDOW_SECONDS),
        num_partitions,
    )

    speed = valid_reading_or_null("speed").cast("double")
    is_plausible = speed <= _MAX_SPEED_RATIO * col("free_flow_speed")
    prediction = fit_linear_regression(
        training.filter((epoch_seconds < cutoff_seconds) & is_plausible),
        _build_features(),
        speed,
    )
    estimate = (
        coalesce("inbound", "outbound", "free_flow_speed")
        if prediction is None
        else prediction
    )
    estimate = greatest(estimate, lit(0.0))
    return test.filter(epoch_seconds >= cutoff_seconds).select(
        "doc_id",
        speed.isNull().alias("imputed"),
        estimate.alias("estimate"),
        coalesce(speed, estimate).alias("filled_speed"),
    )


@job
def impute_speeds(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Impute the speeds that are missing or invalid in the raw store."""
    return fill_speeds(
        *read_tables(spark, data_dir, "raw_positions", "road_links"), cutoff
    )
