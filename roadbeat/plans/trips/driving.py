"""Driving behaviour: stops, near collisions, speeding and hard braking."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, isnotnull, last, when

from roadbeat.catalog import job
from roadbeat.functions.readings import (
    STATIONARY_SPEED,
    has_departed,
    is_finite,
    is_valid_reading,
)
from roadbeat.operators.joins import null_safe_join
from roadbeat.operators.partitions import (
    count_and_find_hot_keys,
    estimate_shuffle_partitions,
)
from roadbeat.operators.sequences import (
    log_slice_index,
    runs,
    slice_index,
    with_following,
    with_previous_within,
    with_running_total,
)
from roadbeat.operators.trajectories import join_roads, deduplicate_readings
from roadbeat.schemas import TICK_SECONDS
from roadbeat.sources.tables import read_table, read_tables

# Hard braking starts at or above this speed and loses more than half of it within one tick.
_MIN_BRAKING_START_SPEED = 10.0

# A time headway below this threshold counts as close following.
_MIN_SAFE_HEADWAY_SECONDS = 2


def find_stops(trajectories: DataFrame, max_gap: int = 2 * TICK_SECONDS) -> DataFrame:
    """Find each vehicle's runs of consecutive stationary readings on a link, numbered in order."""
    on_link_readings = trajectories.filter(
        is_valid_reading("v") & isnotnull("link") & has_departed()
    )
    readings = deduplicate_readings(on_link_readings, "link", "v")
    readings = readings.withColumn("standing", col("v") < STATIONARY_SPEED)
    state_runs = runs(
        readings, ["name"], "t", same=["link", "standing"], max_gap=max_gap
    )
    numbered_stops = with_running_total(
        state_runs.filter("standing"),
        ["name"],
        ["first"],
        slice_index("first"),
        "stop_no",
    )
    return numbered_stops.select(
        "name",
        col("stop_no").cast("int"),
        "link",
        col("first").alias("start_t"),
        col("last").alias("end_t"),
        "readings",
        (col("last") - col("first")).alias("stop_seconds"),
    )


def find_closest_approaches(trajectories: DataFrame, roads: DataFrame) -> DataFrame:
    """Compute the minimum gap and time to collision with the leader, per vehicle and link.

    Positions are sorted within each link, so each vehicle is compared only with its leader: the
    slowest vehicle at the next occupied position. A link is split into position ranges only for
    hot (link, t) keys, which have too many vehicles for one task.
    """
    valid_readings = join_roads(
        trajectories.filter(is_finite("x") & is_valid_reading("v")), roads
    )
    row_count, is_hot_key = count_and_find_hot_keys(valid_readings, "link", "t")
    num_partitions = estimate_shuffle_partitions(valid_readings, count=row_count)
    readings = deduplicate_readings(
        valid_readings, "link", "x", "v", tasks=num_partitions
    )
    gap = col("following.x") - col("x")
    closing_speed = col("v") - col("following.v")
    return (
        _find_leaders_per_link(
            readings.filter(~is_hot_key).repartition(num_partitions, "link", "t")
        )
        .unionByName(_find_leaders_skew_safe(readings.filter(is_hot_key)))
        .groupBy("name", "link")
        .agg(
            count("*").alias("led_readings"),
            count_if(closing_speed > 0).alias("closing_readings"),
            F.min(gap).alias("min_gap"),
            F.min(when(closing_speed > 0, gap / closing_speed)).alias("min_ttc"),
        )
    )


def _find_leaders_per_link(readings: DataFrame) -> DataFrame:
    """Return the readings that have a leader, with the leader in ``following``.

    Each (link, t) key is sorted in a single window partition.
    """
    paired = with_following(readings, ["link", "t"], "x", ["x", "v"], small_keys=True)
    # Only the fastest vehicle at a position sorts next to the leader, so forward-fill the others.
    adjacent_leader = when(col("following.x") > col("x"), col("following"))
    front_to_back_window = Window.partitionBy("link", "t").orderBy(desc("x"), desc("v"))
    leader = last(adjacent_leader, ignorenulls=True).over(front_to_back_window)
    return paired.withColumn("following", leader).filter(isnotnull("following"))


def _find_leaders_skew_safe(readings: DataFrame) -> DataFrame:
    """Find leaders for hot keys, using extra shuffles to distribute skewed links and positions."""
    positions = readings.groupBy("link", "t", "x").agg(F.min("v").alias("v"))
    has_leader = isnotnull("following")
    position_slices = log_slice_index("x")
    leaders = with_following(
        positions,
        ["link", "t"],
        "x",
        ["x", "v"],
        keep=has_leader,
        slices=position_slices,
    )
    return null_safe_join(readings, leaders.drop("v"), ["link", "t", "x"])


def count_risky_driving_events(trajectories: DataFrame, roads: DataFrame) -> DataFrame:
    """Count speeding, hard braking and close following events per vehicle."""
    valid_readings = join_roads(
        trajectories.filter(is_valid_reading("v")), roads, "free_flow_speed"
    )
    readings = deduplicate_readings(valid_readings, "link", "s", "v", "free_flow_speed")
    num_partitions = estimate_shuffle_partitions(trajectories)
    readings = with_previous_within(
        readings, ["name"], "t", ["v"], reach=TICK_SECONDS, tasks=num_partitions
    )
    speed = col("v")
    previous_speed = col("previous.v")
    is_hard_brake = (previous_speed >= _MIN_BRAKING_START_SPEED) & (
        speed < previous_speed / 2
    )
    is_too_close = is_valid_reading("s") & (
        col("s") < _MIN_SAFE_HEADWAY_SECONDS * speed
    )
    return readings.groupBy("name").agg(
        count("*").alias("readings"),
        count_if(speed > col("free_flow_speed")).alias("speeding"),
        F.max(speed / col("free_flow_speed")).alias("max_speed_ratio"),
        count_if(is_hard_brake).alias("hard_brakes"),
        count_if(is_too_close).alias("close_following"),
    )


@job
def vehicle_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the location and duration of each vehicle's stops on the road."""
    return find_stops(read_table(spark, data_dir, "trajectories"))


@job
def following_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how close each vehicle comes to a rear-end collision on each link."""
    return find_closest_approaches(
        *read_tables(spark, data_dir, "trajectories", "road_links")
    )


@job
def driving_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count risky driving events per vehicle."""
    return count_risky_driving_events(
        *read_tables(spark, data_dir, "trajectories", "road_links")
    )
