"""Planned traffic demand between origins and destinations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from roadbeat.functions.readings import is_finite


def filter_valid_demands(demands: DataFrame) -> DataFrame:
    """Return the demand rows with a finite, positive rate and ``start_t`` before ``end_t``."""
    flat_demands = demands.select(
        "orig", "dest", "times.start_t", "times.end_t", "demand"
    )
    return flat_demands.filter(is_finite("demand") & (col("demand") > 0)).filter(
        "start_t < end_t"
    )


def planned_vehicles(demands: DataFrame) -> DataFrame:
    """Sum the planned ``vehicles`` over all intervals for each origin-destination pair."""
    duration_seconds = col("end_t").cast("double") - col("start_t")
    return (
        filter_valid_demands(demands)
        .groupBy("orig", "dest")
        .agg(F.sum(col("demand") * duration_seconds).alias("vehicles"))
    )
