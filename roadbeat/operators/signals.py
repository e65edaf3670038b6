"""Derive the traffic signal plan at the downstream end of each link."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, coalesce, col, lit, pmod

from roadbeat.operators.joins import null_safe_join


def signal_plans(roads: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the ``cycle`` length, ``green_start`` and ``green_end`` of each signalled link.

    All three are in seconds, and cycles start at multiples of the cycle length.
    """

    def sum_durations(durations: Column) -> Column:
        zero = lit(0).cast("long")
        return aggregate(
            durations, zero, lambda acc, duration: acc + coalesce(duration, zero)
        )

    group = col("signal_group")
    junctions = nodes.select(col("node").alias("to_node"), "signal_times")
    return (
        null_safe_join(roads.filter(group.isNotNull()), junctions, "to_node")
        .select(
            "link",
            sum_durations(col("signal_times")).alias("cycle"),
            sum_durations(F.filter("signal_times", lambda _, i: i < group)).alias(
                "green_start"
            ),
            sum_durations(F.filter("signal_times", lambda _, i: i <= group)).alias(
                "green_end"
            ),
        )
        .filter(col("cycle") > 0)
    )


def is_green(time_seconds: Column) -> Column:
    """Check whether the row's signal plan is in its green phase at the given time."""
    cycle_offset = pmod(time_seconds, col("cycle"))
    return (cycle_offset >= col("green_start")) & (cycle_offset < col("green_end"))
