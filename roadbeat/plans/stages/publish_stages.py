"""Publishing stages, from the trajectory table to the topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roadbeat.catalog import job
from roadbeat.functions.payloads import decode_payload
from roadbeat.functions.times import parse_bound
from roadbeat.operators import positions
from roadbeat.operators.columns import require_columns
from roadbeat.operators.partitions import repartition_if_small
from roadbeat.plans.feed.publishing import DEFAULT_START, publish
from roadbeat.plans.feed.snapshots import sort_by_tick
from roadbeat.schemas import RUN_SECONDS, TICK_SECONDS, TRAJECTORY_COLUMNS
from roadbeat.sources.tables import read_table, table_path
from roadbeat.sources.topics import FolderTopic
from roadbeat.sources.trajectory_files import read_trajectories, write_csv
from roadbeat.workspace import resolve_output_folder


def _decode_messages(messages: DataFrame) -> DataFrame:
    return messages.select(decode_payload(col("value")).alias("message"))


@job
def trajectory_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the trajectory table and validate that all required columns are present."""
    trajectories = read_trajectories(spark, table_path(data_dir, "trajectories"))
    return require_columns(trajectories, *TRAJECTORY_COLUMNS).select(
        *TRAJECTORY_COLUMNS
    )


@job
def csv_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the trajectories as CSV and return the raw lines of the output."""
    path = resolve_output_folder(spark, out_dir, "csv-export")
    write_csv(repartition_if_small(read_table(spark, data_dir, "trajectories")), path)
    return spark.read.text(path, lineSep="\n").toDF("line")


@job
def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the trajectory columns to their message field names."""
    return positions.rename_to_message_fields(
        read_table(spark, data_dir, "trajectories")
    )


@job
def drop_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the platoon size column, which is not part of the message schema."""
    return positions.drop_platoon_size(read_table(spark, data_dir, "trajectories"))


@job
def exclude_waiting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to rows for vehicles that have entered the network."""
    return positions.filter_on_network(read_table(spark, data_dir, "trajectories"))


@job
def tick_grid_filter(
    spark: SparkSession,
    data_dir: str,
    step: int = TICK_SECONDS,
    duration: int = RUN_SECONDS,
) -> DataFrame:
    """Filter to positions aligned with the run's tick grid."""
    renamed = positions.to_positions(read_table(spark, data_dir, "trajectories"))
    return positions.filter_to_tick_grid(renamed, step, duration)


@job
def sort_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all positions by tick."""
    return sort_by_tick(
        positions.to_positions(read_table(spark, data_dir, "trajectories"))
    )


@job
def stamp_ticks(
    spark: SparkSession, data_dir: str, start: str = DEFAULT_START
) -> DataFrame:
    """Convert the ticks of publishable positions to time strings."""
    publishable = positions.get_publishable_positions(
        repartition_if_small(read_table(spark, data_dir, "trajectories"))
    )
    return positions.ticks_to_time_strings(publishable, parse_bound(start))


@job
def json_encode(
    spark: SparkSession, data_dir: str, start: str = DEFAULT_START
) -> DataFrame:
    """Return the JSON-encoded messages without publishing them."""
    return _decode_messages(positions.encode(stamp_ticks(spark, data_dir, start)))


@job
def topic_publish(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: str = DEFAULT_START,
) -> DataFrame:
    """Publish the trajectories to a folder-backed topic and return its messages as strings."""
    topic = FolderTopic(resolve_output_folder(spark, out_dir, "topic"))
    publish(
        repartition_if_small(read_table(spark, data_dir, "trajectories")),
        topic,
        start,
        source=data_dir,
    )
    return _decode_messages(topic.read(spark))
