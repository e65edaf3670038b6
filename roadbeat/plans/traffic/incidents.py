"""Incident detection: distinguish breakdowns and accidents from normal traffic stops.

A vehicle is flagged as an incident if it stays at the head of its queue for a long time and
normal traffic conditions do not explain the stop:

* A mid-link stop with a clear road ahead has no normal explanation.
* At the stop line it may be waiting for green, so the stop must last longer than a signal cycle.
  It may also be blocked by spillback from a full downstream link.
* A vehicle close behind another is part of a queue, even if the one ahead has stopped reporting.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    lit,
    max_by,
    sequence,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from roadbeat.catalog import job
from roadbeat.functions.readings import (
    STATIONARY_SPEED,
    is_valid_reading,
    valid_reading_or_null,
)
from roadbeat.operators.columns import filter_valid_event_time
from roadbeat.operators.joins import null_safe_join
from roadbeat.operators.sequences import runs, slice_index
from roadbeat.operators.signals import signal_plans
from roadbeat.operators.trajectories import join_roads
from roadbeat.sources.tables import read_tables
from roadbeat.workspace import materialize

# Readings at the same position up to this far apart belong to one continuous stop.
_MAX_GAP_SECONDS = 120

# Time bucket size for comparing queues on the same link and on neighbouring links.
_STEP_SECONDS = 10

# Spacing below this indicates a stopped queue; a link with a queue this near its start is full.
_QUEUE_METRES = 40.0
_STOP_LINE_METRES = 5.0

# Traffic on a full link creeps forward and other approaches refill it, so the link counts as full
# for this long before and after a vehicle is observed stopped at its start.
_REFILL_SECONDS = 60

# A queued vehicle is expected to move off before it has this many readings with a clear road ahead.
_READINGS_TO_MOVE_OFF = 4


def standstills(raw: DataFrame, roads: DataFrame) -> DataFrame:
    """Return each vehicle's stationary periods, counting the readings with a vehicle close ahead."""
    valid_rows = raw.filter(
        isnotnull("name") & is_valid_reading("speed") & is_valid_reading("position")
    )
    reading = struct("link", "position", "spacing", "speed")
    readings = (
        filter_valid_event_time(join_roads(valid_rows, roads))
        .groupBy("name", unix_seconds("event_time").alias("second"))
        .agg(max_by(reading, "doc_id").alias("reading"))
        .select("name", "second", "reading.*")
        .withColumns(
            {
                "spot": F.round("position").cast("double"),
                "hemmed_in": when(
                    valid_reading_or_null("spacing") < _QUEUE_METRES, 1
                ).otherwise(0),
            }
        )
        # Moving readings can be dropped because a change in position already separates stops.
        .filter(col("speed") < STATIONARY_SPEED)
    )
    return runs(
        readings,
        ["name"],
        "second",
        same=["link", "spot"],
        max_gap=_MAX_GAP_SECONDS,
        measures={"hemmed_in": F.sum},
    )


def _explode_time_steps(periods: DataFrame, margin: int = 0) -> DataFrame:
    """Explode each period, padded by ``margin`` seconds at both ends, into one row per ``step``."""
    start = col("first") - margin
    end = col("last") + margin
    steps = sequence(slice_index(start, _STEP_SECONDS), slice_index(end, _STEP_SECONDS))
    return periods.withColumn("step", explode(steps))


def find_incidents(
    raw: DataFrame, roads: DataFrame, nodes: DataFrame, min_seconds: int = 45
) -> DataFrame:
    """Return each incident's link, period, position, vehicle, evidence and maximum queue length."""
    stops = join_roads(standstills(raw, roads), roads, "from_node", "to_node", "length")
    stops = materialize(stops.filter(col("spot") <= col("length") + 1), "standstills")
    duration = col("last") - col("first")

    clear_readings = col("readings") - col("hemmed_in")
    is_clear_ahead = (clear_readings > col("hemmed_in")) | (
        clear_readings >= _READINGS_TO_MOVE_OFF
    )
    evidence = when(
        col("spot") >= col("length") - _STOP_LINE_METRES, "way_was_clear"
    ).when(is_clear_ahead, "free_road_ahead")
    head_candidate = struct("spot", "name", "first", "last", evidence.alias("evidence"))
    queues = (
        _explode_time_steps(stops.filter(duration >= min_seconds))
        .groupBy("link", "to_node", "step")
        .agg(F.max(head_candidate).alias("front"), count("*").alias("vehicles"))
    )
    blocked_exits = (
        _explode_time_steps(
            stops.filter(col("spot") < _QUEUE_METRES), margin=_REFILL_SECONDS
        )
        .select(col("from_node").alias("to_node"), "step", lit(True).alias("exit_full"))
        .distinct()
    )
    queue_heads = (
        queues.join(blocked_exits, ["to_node", "step"], "left")
        .groupBy("link", "front")
        .agg(
            (count("*") * _STEP_SECONDS).alias("leading"),
            (count("exit_full") * _STEP_SECONDS).alias("held_by_spillback"),
            F.max("vehicles").alias("queued_vehicles"),
        )
        .select("*", "front.*")
        .filter(isnotnull("evidence"))
    )
    cycle = coalesce("cycle", lit(0))
    unexplained_seconds = col("leading") - col("held_by_spillback")
    stopped_through_green = (duration > cycle) & (
        unexplained_seconds > greatest(cycle, lit(min_seconds))
    )
    is_mid_link_stop = col("evidence") == "free_road_ahead"
    return (
        null_safe_join(queue_heads, signal_plans(roads, nodes), "link", "left")
        .filter(
            when(is_mid_link_stop, col("leading") >= min_seconds).otherwise(
                stopped_through_green
            )
        )
        .select(
            "link",
            timestamp_seconds("first").alias("start_time"),
            timestamp_seconds("last").alias("end_time"),
            duration.alias("seconds"),
            col("spot").alias("position"),
            "name",
            "evidence",
            "queued_vehicles",
        )
    )


@job
def detect_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the vehicle stops that are not explained by a signal or congestion."""
    tables = read_tables(spark, data_dir, "raw_positions", "road_links", "road_nodes")
    return find_incidents(*tables)
