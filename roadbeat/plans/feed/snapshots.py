"""Per-tick snapshots of a run, using the position message field names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, isnull, spark_partition_id

from roadbeat.catalog import job
from roadbeat.operators.joins import null_safe_join
from roadbeat.operators.positions import (
    to_positions,
    filter_on_network,
    filter_to_tick_grid,
)
from roadbeat.operators.sequences import slice_index, with_running_total
from roadbeat.schemas import POSITION_FIELDS, TICK_SECONDS
from roadbeat.sources.stores import save_table
from roadbeat.sources.tables import read_table
from roadbeat.workspace import materialize, resolve_output_folder


def snapshot(trajectories: DataFrame, tick: int) -> DataFrame:
    """Return the positions of the vehicles on the network at the given tick."""
    return filter_on_network(to_positions(trajectories)).filter(col("time") == tick)


def build_snapshots(
    trajectories: DataFrame, horizon: int, step: int = TICK_SECONDS
) -> DataFrame:
    """Return the positions at every tick before ``horizon``, each with its snapshot's row count.

    Waiting vehicles are included. An empty snapshot produces one row with null vehicle fields.
    """
    positions = filter_to_tick_grid(to_positions(trajectories), step, horizon)
    snapshot_sizes = positions.groupBy("time").agg(count("*").alias("snapshot_size"))
    # Safe to broadcast: at most one row per tick before the horizon, regardless of vehicle count.
    snapshot_sizes = broadcast(snapshot_sizes)
    ticks = trajectories.sparkSession.range(0, horizon, step).select(
        col("id").alias("time")
    )
    empty_snapshots = (
        ticks.join(snapshot_sizes, "time", "left")
        .filter(isnull("snapshot_size"))
        .fillna(0)
    )
    return (
        positions.join(snapshot_sizes, "time")
        .unionByName(empty_snapshots, allowMissingColumns=True)
        .select(
            "time",
            "snapshot_size",
            *(name for name in POSITION_FIELDS if name != "time")
        )
    )


def sort_by_tick(positions: DataFrame) -> DataFrame:
    """Sort positions by tick, splitting large ticks across partitions to limit skew."""
    salted = positions.withColumn("_source", spark_partition_id())
    range_partitioned = salted.repartitionByRange("time", "_source").drop("_source")
    return range_partitioned.sortWithinPartitions("time")


def save_in_tick_order(trajectories: DataFrame, path: str) -> DataFrame:
    """Write the positions sorted by tick and read them back with a global ``row_no``.

    The row number is derived from the row's index within its file and the row counts of the
    preceding files, which avoids a second sort.
    """
    stored = save_table(sort_by_tick(to_positions(trajectories)), path).select(
        "*",
        col("_metadata.file_name").alias("file"),
        col("_metadata.row_index").alias("index"),
    )
    file_stats = stored.groupBy("file").agg(
        F.min("time").alias("first"),
        F.max("time").alias("last"),
        count("*").alias("rows"),
    )
    sort_keys = ["first", "last", "file"]
    file_stats = with_running_total(
        file_stats, [], sort_keys, slice_index("first"), "through", col("rows")
    )
    offsets = file_stats.select("file", (col("through") - col("rows")).alias("before"))
    return null_safe_join(stored, materialize(offsets, "file-offsets"), "file").select(
        (col("before") + col("index") + 1).alias("row_no"), *POSITION_FIELDS
    )


@job
def snapshot_at(spark: SparkSession, data_dir: str, tick: int = 300) -> DataFrame:
    """List the vehicles on the network at the given tick."""
    return snapshot(read_table(spark, data_dir, "trajectories"), tick)


@job
def snapshot_split(spark: SparkSession, data_dir: str, horizon: int = 600) -> DataFrame:
    """Split the start of the run (ten minutes by default) into snapshots five seconds apart."""
    return build_snapshots(read_table(spark, data_dir, "trajectories"), horizon)


@job
def normalize_trajectories(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the trajectories in tick order with the message field names, and number the rows."""
    path = resolve_output_folder(spark, out_dir, "normalized")
    return save_in_tick_order(read_table(spark, data_dir, "trajectories"), path)
