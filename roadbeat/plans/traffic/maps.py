"""Prepare stored positions for plotting on maps and time-space diagrams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    floor,
    isnull,
    struct,
    when,
)

from roadbeat.catalog import job
from roadbeat.functions.readings import finite_or_null, is_valid_reading
from roadbeat.functions.times import MINUTE, floor_to, period_start
from roadbeat.operators.columns import filter_valid_event_time
from roadbeat.operators.joins import null_safe_join
from roadbeat.operators.trajectories import join_roads
from roadbeat.sources.tables import read_tables
from roadbeat.workspace import materialize


def compute_time_space_cells(
    raw: DataFrame, roads: DataFrame, section_metres: int = 50
) -> DataFrame:
    """Aggregate speeds per link, minute and road section, omitting cells without readings."""
    position = col("position").cast("double")
    valid_rows = join_roads(
        raw.filter(is_valid_reading("speed") & is_valid_reading("position")),
        roads,
        "length",
    )
    return (
        filter_valid_event_time(valid_rows.filter(position <= col("length")))
        .groupBy(
            "link",
            period_start("event_time", MINUTE).alias("minute_start"),
            floor_to(floor(position), section_metres).alias("section_start"),
        )
        .agg(
            count("*").alias("readings"),
            count_distinct("name").alias("vehicles"),
            avg("speed").alias("mean_speed"),
            F.min("speed").cast("double").alias("min_speed"),
        )
    )


def compute_map_coordinates(
    raw: DataFrame, roads: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Interpolate each position's map coordinates; ``status`` flags missing or clamped results."""
    for end in ("from", "to"):
        coordinates = nodes.select("node", struct("x", "y")).toDF(f"{end}_node", end)
        roads = null_safe_join(roads, coordinates, f"{end}_node")
    segments = materialize(roads.select("link", "length", "from", "to"), "road-lines")
    position = finite_or_null("position").cast("double")
    status = (
        when(isnull("length"), "unknown_link")
        .when(position.isNull(), "no_position")
        .when((position < 0) | (position > col("length")), "clamped")
        .otherwise("ok")
    )
    raw_fraction = position / col("length")
    fraction = (
        when(raw_fraction < 0, 0.0).when(raw_fraction > 1, 1.0).otherwise(raw_fraction)
    )
    start, end = col("from"), col("to")
    interpolated = {
        axis: start[axis] + fraction * (end[axis] - start[axis]) for axis in ("x", "y")
    }
    return null_safe_join(raw, segments, "link", "left").select(
        "doc_id",
        status.alias("status"),
        fraction.alias("fraction"),
        *(value.alias(f"map_{axis}") for axis, value in interpolated.items()),
    )


@job
def speed_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each link's time-space diagram, in which queues appear as diagonal low-speed bands."""
    return compute_time_space_cells(
        *read_tables(spark, data_dir, "raw_positions", "road_links")
    )


@job
def locate_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert distances along links to map coordinates."""
    return compute_map_coordinates(
        *read_tables(spark, data_dir, "raw_positions", "road_links", "road_nodes")
    )
