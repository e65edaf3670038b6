"""Transform raw trajectory rows into deduplicated readings, link visits and link transitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, struct

from roadbeat.functions.readings import has_departed, is_finite, is_valid_reading
from roadbeat.operators.joins import null_safe_join
from roadbeat.operators.partitions import estimate_shuffle_partitions
from roadbeat.operators.sequences import with_previous
from roadbeat.schemas import TICK_SECONDS, TRAJECTORY_COLUMNS


def join_roads(rows: DataFrame, roads: DataFrame, *road_columns: str) -> DataFrame:
    """Inner join rows to roads on an exact ``link`` match, adding ``road_columns``."""
    return null_safe_join(rows, roads.select("link", *road_columns), "link")


def deduplicate_readings(
    rows: DataFrame, *columns: str, tasks: int | None = None
) -> DataFrame:
    """Deduplicate by vehicle and ``t``, dropping keys with conflicting values in ``columns``.

    Triggers a row count to size the shuffle, unless ``tasks`` specifies the partition count.
    """
    reading = struct(*columns)
    # Structs use sort-based aggregation. Repartition first to avoid sorting a whole file split.
    return (
        rows.repartition(tasks or estimate_shuffle_partitions(rows), "name", "t")
        .groupBy("name", "t")
        .agg(F.min(reading).alias("_lowest"), F.max(reading).alias("_highest"))
        .filter(col("_lowest") == col("_highest"))
        .select("name", "t", "_lowest.*")
    )


def get_link_readings(trajectories: DataFrame, roads: DataFrame) -> DataFrame:
    """Return each vehicle's road link at each ``t``, excluding conflicting readings."""
    return deduplicate_readings(join_roads(trajectories, roads), "link")


def get_location_readings(trajectories: DataFrame) -> DataFrame:
    """Return ``link`` and ``x`` for each vehicle on the network, excluding conflicting readings."""
    on_network = trajectories.filter(
        is_finite("x") & isnotnull("link") & has_departed()
    )
    return deduplicate_readings(on_network, "link", "x")


def get_grid_readings(
    trajectories: DataFrame, roads: DataFrame, *road_columns: str
) -> DataFrame:
    """Return the distinct tick-aligned rows that are on a road link and have a valid speed.

    Each row represents ``dn`` vehicles for one tick.
    """
    on_tick = trajectories.filter(
        (col("t") % TICK_SECONDS == 0) & is_valid_reading("v")
    )
    return join_roads(
        on_tick.select(*TRAJECTORY_COLUMNS).distinct(), roads, *road_columns
    )


def link_entries(readings: DataFrame) -> DataFrame:
    """Return the first reading of each link visit, with the preceding link in ``previous``."""
    link_changed = ~col("link").eqNullSafe(col("previous.link"))
    return with_previous(readings, ["name"], "t", ["link"], keep=link_changed)


def moves(trajectories: DataFrame, roads: DataFrame) -> DataFrame:
    """Return each vehicle's transitions between road links, with ``t`` the time first observed."""
    return (
        link_entries(get_link_readings(trajectories, roads))
        .filter(isnotnull("previous"))
        .select("name", "t", "previous.link", "link")
        .toDF("name", "t", "from_link", "to_link")
    )


def with_junction(link_pairs: DataFrame, roads: DataFrame) -> DataFrame:
    """Add the end node of ``from_link`` and the start node of ``to_link``.

    The columns are ``left_at`` and ``joined_at``; the links are connected if the two are equal.
    """
    ends = roads.select(col("link").alias("from_link"), col("to_node").alias("left_at"))
    starts = roads.select(
        col("link").alias("to_link"), col("from_node").alias("joined_at")
    )
    return null_safe_join(
        null_safe_join(link_pairs, ends, "from_link"), starts, "to_link"
    )
