"""Import and export trajectories as CSV for use with other tools."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get, isnull, lit, nullif, size, when

from roadbeat.catalog import job
from roadbeat.functions.csv_lines import split_fields, to_finite_double, to_integer
from roadbeat.operators.columns import with_column_evaluated_once
from roadbeat.operators.joins import null_safe_join
from roadbeat.operators.partitions import repartition_if_small
from roadbeat.schemas import TRAJECTORY_COLUMNS
from roadbeat.sources.stores import save_by_outcome
from roadbeat.sources.tables import read_table
from roadbeat.sources.trajectory_files import read_csv, write_csv
from roadbeat.workspace import materialize, resolve_output_folder


def parse_csv_lines(lines: DataFrame) -> DataFrame:
    """Parse exported CSV lines (``file_name``, ``line_no``, ``line``) into typed columns.

    A file's header determines whether it has a leading index column. Each non-empty data line gets
    a ``status``: ``ok`` rows have the trajectory columns, and rejected rows keep their raw text.
    """
    layouts = lines.filter(col("line_no") == 1).select(
        "file_name",
        col("line").startswith(",").cast("int").alias("skip"),
        size(split_fields(col("line"))).alias("width"),
    )
    layouts = materialize(layouts, "layouts")
    data_lines = null_safe_join(
        lines.filter("line_no != 1 AND line != ''"), layouts, "file_name"
    )
    data_lines = with_column_evaluated_once(
        data_lines, "fields", split_fields(col("line"))
    )
    raw_fields = {
        name: nullif(get("fields", col("skip") + index), lit(""))
        for index, name in enumerate(TRAJECTORY_COLUMNS)
    }
    numeric_fields = {
        "dn": to_integer(raw_fields["dn"], "int"),
        "t": to_integer(raw_fields["t"], "bigint"),
        **{name: to_finite_double(raw_fields[name]) for name in ("x", "s", "v")},
    }
    has_invalid_number: Column = reduce(
        or_, (raw_fields[name].isNotNull() & isnull(name) for name in numeric_fields)
    )
    status = (
        when(size("fields") != col("width"), "field_count")
        .when(has_invalid_number, "bad_number")
        .when(isnull("name") | isnull("t"), "missing_field")
        .otherwise("ok")
    )
    is_valid = col("status") == "ok"
    return (
        data_lines.withColumns(raw_fields | numeric_fields)
        .withColumn("status", status)
        .select(
            "file_name",
            "line_no",
            "status",
            *(when(is_valid, col(name)).alias(name) for name in TRAJECTORY_COLUMNS),
            when(~is_valid, col("line")).alias("rejected_line"),
        )
    )


@job
def export_trajectories_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the unfiltered trajectory table as CSV and return it as read back."""
    path = resolve_output_folder(spark, out_dir, "csv-export")
    write_csv(repartition_if_small(read_table(spark, data_dir, "trajectories")), path)
    return read_csv(spark, path, line_end="\n")


@job
def import_trajectory_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load CSV lines into a typed trajectory table, and quarantine invalid lines with a reason."""
    parsed = parse_csv_lines(
        repartition_if_small(read_table(spark, data_dir, "trajectory_lines"))
    )
    path = resolve_output_folder(spark, out_dir, "csv-import")
    return save_by_outcome(parsed, path, col("status") == "ok").drop(
        "rejected_line", "outcome"
    )
