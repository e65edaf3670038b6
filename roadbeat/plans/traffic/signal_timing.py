"""Infer traffic signal plans from vehicle behaviour at the stop line."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    count_if,
    explode,
    greatest,
    isnotnull,
    lit,
    pmod,
    struct,
    when,
)

from roadbeat.catalog import job
from roadbeat.functions.readings import is_finite
from roadbeat.functions.times import floor_to
from roadbeat.operators.partitions import estimate_shuffle_partitions
from roadbeat.operators.sequences import with_previous_within
from roadbeat.operators.trajectories import join_roads, deduplicate_readings
from roadbeat.schemas import TICK_SECONDS
from roadbeat.sources.tables import read_tables
from roadbeat.workspace import materialize

_STOP_LINE_METRES = 1.0

# Cycle lengths evaluated at every junction, since sparse traffic may show no periodicity.
_COMMON_CYCLES = range(30, 155, TICK_SECONDS)
# Vote margin required of an uncommon cycle length, since one of many could fit better by chance.
_UNCOMMON_CYCLE_PENALTY = 4
# Segment length in ticks and zero-padding factor for the averaged power spectrum.
_SPECTRUM_TICKS = 2048
_SPECTRUM_PADDING = 8
# Approximate memory cost of a vote, in readings, once exploded across all candidate cycles.
_VOTE_WEIGHT = 10

# Minimum agreement per junction and observations per signal group for a plan to be resolved.
_MIN_RESOLVED_AGREEMENT = 0.9
_MIN_RESOLVED_OBSERVATIONS = 20


def count_stop_line_events(trajectories: DataFrame, roads: DataFrame) -> DataFrame:
    """Count ``crossed`` and ``held`` vehicles per junction, signal group and tick.

    A vehicle counts as crossed if it is on an outgoing link of the junction one tick later, and as
    held if it is at the stop line one tick later.
    """
    road_columns = ("from_node", "to_node", "length", "signal_group")
    positions = join_roads(
        deduplicate_readings(trajectories.filter(is_finite("x")), "link", "x"),
        roads,
        *road_columns
    )
    lag_columns = ["t", "link", "to_node", "signal_group"]
    previous = col("previous")
    same_link = col("link") == previous["link"]
    crossed = ~same_link & (col("from_node") == previous["to_node"])
    held = same_link & (F.abs(col("length") - col("x")) <= _STOP_LINE_METRES)
    return (
        with_previous_within(
            positions,
            ["name"],
            "t",
            lag_columns,
            reach=TICK_SECONDS,
            tasks=estimate_shuffle_partitions(trajectories),
        )
        .filter(
            previous["signal_group"].isNotNull()
            & (col("t") - previous["t"] == TICK_SECONDS)
        )
        .filter(crossed | held)
        .groupBy(
            previous["to_node"].alias("node"),
            previous["signal_group"].alias("signal_group"),
            floor_to(previous["t"], TICK_SECONDS).alias("t"),
        )
        .agg(count_if(crossed).alias("crossed"), count_if(held).alias("held"))
    )


def _compute_green_votes(events: DataFrame, roads: DataFrame) -> DataFrame:
    """Count the votes for and against each signal group being green at each tick.

    A group's own crossings count for green and its held vehicles count against. Crossings in
    other groups also count against, since only one group is green at a time.
    """
    signal_groups = roads.filter(isnotnull("signal_group")).select(
        col("to_node").alias("node"), col("signal_group").alias("voted_on")
    )
    same_group = col("signal_group") == col("voted_on")
    votes = events.join(signal_groups.distinct(), "node").select(
        "node",
        col("voted_on").alias("signal_group"),
        "t",
        when(same_group, col("crossed")).otherwise(0).alias("for"),
        when(same_group, col("held")).otherwise(col("crossed")).alias("against"),
    )
    vote_sums = (F.sum(name).alias(name) for name in ("for", "against"))
    return materialize(
        votes.groupBy("node", "signal_group", "t").agg(*vote_sums), "signal-votes"
    )


def _make_cycle_detector(tick_seconds: int) -> Callable[[pa.Table], pa.Table]:
    """Build an Arrow function that detects candidate cycle lengths from one junction's votes.

    Candidates lie around the dominant period and its multiples. The returned function uses nothing
    from this package, so executors need not have it installed.
    """

    def detect_cycles(votes: pa.Table) -> pa.Table:
        t, groups, net_votes = (
            votes[name].to_numpy() for name in ("t", "signal_group", "net")
        )
        segments, offsets = np.divmod((t - t.min()) // tick_seconds, _SPECTRUM_TICKS)
        fft_size = _SPECTRUM_TICKS * _SPECTRUM_PADDING
        power = np.zeros(fft_size // 2 + 1)
        for segment, group in set(zip(segments, groups)):
            mask = (segments == segment) & (groups == group)
            signs = np.sign(net_votes[mask])
            power += (
                np.abs(
                    np.fft.rfft(
                        np.bincount(offsets[mask], signs - signs.mean()), fft_size
                    )
                )
                ** 2
            )
        periods = tick_seconds * fft_size / np.arange(1, len(power))
        max_period = (t.max() - t.min()) / 3
        dominant_period = periods[
            np.argmax(np.where(periods <= max_period, power[1:], 0))
        ]
        cycles = np.add.outer(
            np.round(dominant_period * np.arange(1, 4)), [-1, 0, 1]
        ).ravel()
        cycles = cycles[(cycles >= 2 * tick_seconds) & (cycles <= max_period)].astype(
            np.int32
        )
        node = pa.array([votes["node"][0].as_py()], pa.string())
        return pa.table(
            {"node": node, "cycles": pa.array([cycles], pa.list_(pa.int32()))}
        )

    return detect_cycles


def _find_best_green_intervals(votes: DataFrame) -> DataFrame:
    """Find the interval with the highest net vote for each signal group and candidate cycle.

    Votes are repartitioned by junction before being exploded across the cycles. All later steps
    operate within a junction, so the exploded rows are never shuffled.
    """
    vote_sums = [F.sum(name).alias(name) for name in ("for", "against")]
    detected_cycles = (
        votes.withColumn("net", col("for") - col("against"))
        .groupBy("node")
        .applyInArrow(
            _make_cycle_detector(TICK_SECONDS), "node STRING, cycles ARRAY<INT>"
        )
    )
    votes_by_phase = (
        votes.join(materialize(detected_cycles, "signal-rhythms"), "node")
        .repartition(estimate_shuffle_partitions(votes, _VOTE_WEIGHT), "node")
        .withColumn("cycle", explode(array_union("cycles", lit(list(_COMMON_CYCLES)))))
        .groupBy("node", "cycle", "signal_group", pmod("t", "cycle").alias("phase"))
        .agg(*vote_sums)
        .withColumn("net", col("for") - col("against"))
    )
    # Each window partition holds one row per tick of a cycle.
    group_window = Window.partitionBy("node", "cycle", "signal_group")
    running_window = group_window.orderBy("phase")
    running_net = col("through")
    phase_end = col("phase") + TICK_SECONDS
    prefix = struct((running_net - col("net")).alias("before"), "phase")
    min_prefix = F.min(prefix).over(running_window)
    max_prefix = F.max(prefix).over(running_window)
    # The green interval either ends at this tick or wraps around a red interval that ends here.
    contiguous_interval = struct(
        (running_net - min_prefix["before"]).alias("gain"),
        (phase_end - min_prefix["phase"]).alias("seconds"),
        min_prefix["phase"].alias("start"),
    )
    wrapped_interval = struct(
        (F.sum("net").over(group_window) - (running_net - max_prefix["before"])).alias(
            "gain"
        ),
        (col("cycle") - (phase_end - max_prefix["phase"])).alias("seconds"),
        pmod(phase_end, "cycle").alias("start"),
    )
    return (
        votes_by_phase.withColumn("through", F.sum("net").over(running_window))
        .withColumn("green", greatest(contiguous_interval, wrapped_interval))
        .groupBy("node", "cycle", "signal_group")
        .agg(F.max("green").alias("green"), *vote_sums)
    )


def infer_signal_plans(trajectories: DataFrame, roads: DataFrame) -> DataFrame:
    """Infer each junction's cycle length and each group's green interval, at tick resolution.

    Candidates are the common cycle lengths plus any detected in the junction's votes that repeat at
    least three times in the run. Each is scored by grouping votes by time modulo the cycle. The one
    whose green intervals contradict the fewest votes is selected, with ties going to the shortest.
    ``agreement`` is the fraction of a group's ``observations`` that match the plan. A plan is not
    ``resolved`` if agreement is low, or it has so few observations that it could fit by chance.
    """
    green_intervals = _find_best_green_intervals(
        _compute_green_votes(count_stop_line_events(trajectories, roads), roads)
    )
    gain = col("green.gain")
    cycle_window = Window.partitionBy("node", "cycle")
    penalty = when(col("cycle").isin(*_COMMON_CYCLES), 0).otherwise(
        _UNCOMMON_CYCLE_PENALTY
    )
    rank_key = struct((penalty - F.sum(gain).over(cycle_window)).alias("loss"), "cycle")
    observations = col("for") + col("against")
    matching_votes = gain + col("against")
    is_good_fit = F.sum(matching_votes).over(
        cycle_window
    ) >= _MIN_RESOLVED_AGREEMENT * F.sum(observations).over(cycle_window)
    is_resolved = is_good_fit & (observations >= _MIN_RESOLVED_OBSERVATIONS)
    return (
        green_intervals.withColumns({"standing": rank_key, "resolved": is_resolved})
        .withColumn("best", F.min("standing").over(Window.partitionBy("node")))
        .filter((col("standing") == col("best")) & (observations > 0))
        .select(
            "node",
            "signal_group",
            col("cycle").alias("cycle_seconds"),
            col("green.start").cast("int").alias("green_start"),
            col("green.seconds").cast("int").alias("green_seconds"),
            observations.alias("observations"),
            (matching_votes / observations).alias("agreement"),
            "resolved",
        )
    )


@job
def infer_signal_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each junction's signal plan from trajectories, to verify or replace recorded plans."""
    return infer_signal_plans(
        *read_tables(spark, data_dir, "trajectories", "road_links")
    )
