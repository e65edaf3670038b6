"""Read trajectory tables from Parquet or CSV, and export them to CSV."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, nullif
from pyspark.sql.types import DoubleType, StringType

from roadbeat.operators.columns import require_columns
from roadbeat.schemas import TRAJECTORY_COLUMNS, TRAJECTORY_SCHEMA
from roadbeat.sources.folders import glob_paths

# Standard CSV: quotes are escaped by doubling, and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable (one task reads each), so limit their size.
_ROWS_PER_FILE = 2_000_000


def write_csv(trajectories: DataFrame, path: str) -> None:
    """Export a trajectory table to CSV, overwriting any earlier export.

    Nulls, NaNs and empty strings are all written as empty fields. Raises ``ValueError`` if the
    folder contains anything other than an earlier export.
    """
    unexpected_paths = glob_paths(trajectories.sparkSession, f"{path}/[^_.]*")
    unexpected_paths = [
        entry
        for entry in unexpected_paths
        if not re.search(r"/part-[^/]*\.csv$", entry)
    ]
    if unexpected_paths:
        raise ValueError(
            f"{path} is not an earlier export: it holds {unexpected_paths[0]}."
        )
    export_df = require_columns(trajectories, *TRAJECTORY_COLUMNS).select(
        *TRAJECTORY_COLUMNS
    )
    empty_values = {StringType(): "", DoubleType(): float("nan")}
    nullified_cols = {
        field.name: nullif(field.name, lit(empty_values[field.dataType]))
        for field in export_df.schema
        if field.dataType in empty_values
    }
    writer = export_df.withColumns(nullified_cols).write.mode("overwrite")
    writer.options(**_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=_ROWS_PER_FILE).csv(
        path
    )


def read_csv(spark: SparkSession, path: str, line_end: str | None = None) -> DataFrame:
    """Read a CSV export, with or without a leading unnamed index column.

    A malformed row or mismatched header fails the read instead of shifting values into the wrong
    columns. Without ``line_end``, the line separator is detected per file.
    """
    options = {
        **_CSV_OPTIONS,
        "multiLine": True,
        **({"lineSep": line_end} if line_end else {}),
    }
    header = spark.read.options(**options).csv(path).columns
    if header[:1] == ["_c0"]:
        # Spark validates headers against the schema, so the index field needs an empty name.
        schema = f"`` STRING, {TRAJECTORY_SCHEMA}"
    else:
        schema = TRAJECTORY_SCHEMA
    reader = spark.read.schema(schema).options(
        **options, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(path).select(*TRAJECTORY_COLUMNS)


def read_trajectories(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a trajectory table from ``parquet`` or ``csv`` files."""
    if file_format == "csv":
        return read_csv(spark, path)
    return spark.read.format(file_format).load(path)
