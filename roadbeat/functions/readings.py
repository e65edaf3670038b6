"""Predicates and aggregates for sensor readings, which can be null, NaN, negative or infinite."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when

from roadbeat.schemas import WAITING_LINK

# Speed threshold, in metres per second, below which a vehicle is stationary.
STATIONARY_SPEED = 1.0

# A link is congested when traffic speed is below this fraction of its free-flow speed.
CONGESTED_RATIO = 0.5


def is_finite(col_name: str) -> Column:
    """Check whether a column's value is finite; null input returns null."""
    # Spark sorts NaN above infinity, so plain comparisons reject it and allow Parquet pushdown.
    return (col(col_name) > -math.inf) & (col(col_name) < math.inf)


def is_valid_reading(col_name: str) -> Column:
    """Check whether a column's value is finite and non-negative; null input returns null."""
    return (col(col_name) >= 0) & (col(col_name) < math.inf)


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(col_name), col(col_name))


def valid_reading_or_null(col_name: str) -> Column:
    """Replace NaN, infinite and negative values with null."""
    return when(is_valid_reading(col_name), col(col_name))


def sum_non_null_weights(value: Column, weight_col: str) -> Column:
    """Sum the weights of rows with a non-null value, returning 0 if all values are null."""
    return F.sum(when(value.isNotNull(), col(weight_col)).otherwise(0))


def weighted_mean(value: Column, weight_col: str) -> Column:
    """Compute the weighted mean of the non-null values, returning null if there are none."""
    return try_divide(
        F.sum(value * col(weight_col)), sum_non_null_weights(value, weight_col)
    )


def is_congested(speed_col: str) -> Column:
    """Check whether a speed indicates congestion relative to the row's ``free_flow_speed``."""
    return col(speed_col) < CONGESTED_RATIO * col("free_flow_speed")


def has_departed() -> Column:
    """Check that the vehicle is not waiting to depart; a null link counts as departed."""
    return ~col("link").eqNullSafe(WAITING_LINK)
