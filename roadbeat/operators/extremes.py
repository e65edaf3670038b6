"""Mergeable aggregates that find the least-occupied and the fastest link in link statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnan, isnotnull, isnull, struct, when

from roadbeat.operators.sequences import AggFunc

# Functions for rolling up the columns from extremes_agg_exprs() to coarser groups.
EXTREMES_MERGE_FUNCS: dict[str, AggFunc] = {
    "candidates": F.sum,
    "least": F.min,
    "fastest": F.min,
}


def extremes_agg_exprs(stats: DataFrame) -> list[Column]:
    """Return aggregates for the ``candidates`` count and the ``least`` and ``fastest`` row structs.

    Ties are broken by insertion order if ``doc_id`` is present, otherwise by earliest time and
    then smallest link, so the result is independent of partitioning. Null and NaN speeds are
    ignored.
    """
    time_cols = ["event_time"] if "event_time" in stats.columns else []
    if "doc_id" in stats.columns:
        tiebreakers = ["doc_id", *time_cols, "link"]
    else:
        tiebreakers = [*time_cols, isnull("link").alias("unlinked"), "link"]
    has_speed = isnotnull("vspeed") & ~isnan("vspeed")
    speed_desc_key = struct((-col("vspeed")).alias("slowness"), *tiebreakers, "vspeed")
    return [
        count("*").alias("candidates"),
        F.min(when(isnotnull("vcount"), struct("vcount", *tiebreakers))).alias("least"),
        F.min(when(has_speed, speed_desc_key)).alias("fastest"),
    ]


def flatten_extremes(with_times: bool = False) -> list[Column]:
    """Flatten the ``least`` and ``fastest`` structs into report columns."""
    columns = {
        "min_link": "least.link",
        "min_time": "least.event_time",
        "min_vcount": "least.vcount",
        "max_link": "fastest.link",
        "max_time": "fastest.event_time",
        "max_vspeed": "fastest.vspeed",
    }
    return [
        col(field).alias(name)
        for name, field in columns.items()
        if with_times or not name.endswith("_time")
    ]
