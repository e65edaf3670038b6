"""Compute exact percentiles and medians without buffering or sorting all values of a key.

Both take a histogram: one row per key and distinct value, with its row count in ``weight``.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    isnotnull,
    lit,
    shiftright,
    when,
)

from roadbeat.operators.sequences import log_slice_index


def compute_histogram(
    rows: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Count the rows per key and value."""
    return rows.groupBy(*keys, value_col).agg(count("*").alias("weight"))


def compute_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute nearest-rank percentiles per key: the smallest value >= at least p% of the rows."""

    def make_rank_fn(percentile: int) -> Callable[[Column], Column]:
        return lambda total: call_function("div", total * percentile + 99, lit(100))

    rank_fns = {
        name: make_rank_fn(percentile) for name, percentile in percentiles.items()
    }
    return _values_at_ranks(histogram, keys, value_col, rank_fns)


def median(
    histogram: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the median per key, averaging the two middle values when the count is even."""
    rank_fns = {
        "lower": lambda total: shiftright(total + 1, 1),
        "upper": lambda total: shiftright(total + 2, 1),
    }
    bounds = _values_at_ranks(histogram, keys, value_col, rank_fns)
    return bounds.select(
        *keys, "total", ((col("lower") + col("upper")) / 2).alias(output_col)
    )


def _values_at_ranks(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    rank_fns: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Return each key's ``total`` weight and the value at each rank derived from that total.

    Cumulative weights over narrow value bands locate each rank's band; only that band is sorted.
    """
    # Spark would infer this filter for only one of the two uses below, and read the input twice.
    banded = histogram.withColumn("_band", log_slice_index(value_col)).filter(
        isnotnull("_band")
    )
    key_window = Window.partitionBy(*keys)
    ranks = {name: rank_fn(col("total")) for name, rank_fn in rank_fns.items()}
    band_end_rank = col("_below") + col("_in_band")
    target_bands = (
        banded.groupBy(*keys, "_band")
        .agg(F.sum("weight").alias("_in_band"))
        .withColumns(
            {
                "_below": F.sum("_in_band").over(key_window.orderBy("_band"))
                - col("_in_band"),
                "total": F.sum("_in_band").over(key_window),
            }
        )
        .filter(
            reduce(
                or_,
                (r.between(col("_below") + 1, band_end_rank) for r in ranks.values()),
            )
        )
    )
    band_window = Window.partitionBy(*keys, "_band").orderBy(value_col)
    return (
        banded.join(target_bands, [*keys, "_band"])
        .withColumn("_reached", col("_below") + F.sum("weight").over(band_window))
        .groupBy(*keys, "total")
        .agg(
            *(
                F.min(when(col("_reached") >= rank, col(value_col))).alias(name)
                for name, rank in ranks.items()
            )
        )
    )
