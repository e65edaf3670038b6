"""Helpers for validating, deriving and filtering on columns."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, isnull

from roadbeat.functions.times import parse_time, utc_date


def require_columns(df: DataFrame, *col_names: str) -> DataFrame:
    """Return ``df``, or raise ``ValueError`` if a column is missing. Triggers no Spark job."""
    missing = [name for name in col_names if name not in df.columns]
    if missing:
        raise ValueError(f"Missing columns {missing}; the input has {df.columns}.")
    return df


def get_column_type(df: DataFrame, col_name: str) -> str:
    """Return a column's data type as a schema string."""
    return df.schema[col_name].dataType.simpleString()


def with_column_evaluated_once(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add a column whose expensive expression is evaluated only once per row.

    With ``withColumn``, Spark inlines the expression into every downstream filter on the column.
    Wrapping it in ``explode`` blocks that predicate pushdown.
    """
    return df.withColumn(col_name, explode(array(expr)))


def with_event_time(df: DataFrame) -> DataFrame:
    """Populate ``event_time``, where it is missing or null, by parsing the ``time`` string."""
    if "event_time" not in df.columns:
        return with_column_evaluated_once(df, "event_time", parse_time("time"))
    if "time" not in df.columns:
        return df
    return df.withColumn("event_time", coalesce("event_time", parse_time("time")))


def with_event_date(df: DataFrame) -> DataFrame:
    """Add ``event_time`` and its UTC date, ``event_date``, the storage partition column."""
    return with_event_time(df).withColumn("event_date", utc_date("event_time"))


def filter_between_or_null(
    df: DataFrame, col_name: str, start: date, end: date
) -> DataFrame:
    """Filter to an inclusive date range, keeping rows where the column is null or missing."""
    if col_name not in df.columns:
        return df
    # Pass the bounds as strings so that any year is supported.
    return df.filter(
        col(col_name).between(start.isoformat(), end.isoformat()) | isnull(col_name)
    )


def filter_valid_event_time(df: DataFrame) -> DataFrame:
    """Add ``event_time`` and drop rows whose timestamp is missing or cannot be parsed."""
    return with_event_time(df).filter(col("event_time").isNotNull())
