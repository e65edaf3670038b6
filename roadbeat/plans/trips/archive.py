"""Reduce the size of a run by sampling vehicles or simplifying their trajectories."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    flatten,
    floor,
    inline,
    lag,
    lead,
    lit,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from roadbeat.catalog import job
from roadbeat.functions.times import DAY
from roadbeat.operators.joins import null_safe_join
from roadbeat.operators.sequences import slice_index, with_running_total
from roadbeat.operators.trajectories import get_location_readings
from roadbeat.sources.stores import save_table
from roadbeat.sources.tables import read_table
from roadbeat.workspace import resolve_output_folder

# Prevents rounding errors from pushing an interpolated position outside the tolerance.
_EPSILON_METRES = 1e-7

# Visits are collected in segments of up to this duration, with at most one reading per second.
_MAX_SEGMENT_SECONDS = DAY // 4
READINGS_PER_CHUNK = 50_000


def sample_vehicles_by_origin(
    trajectories: DataFrame, one_in: int, seed: int
) -> DataFrame:
    """Sample exactly one in ``one_in`` vehicles per origin, rounded up, with sampling weights.

    The vehicles with the lowest seeded hashes are selected, so the sample does not depend on
    row order or the number of rows per vehicle.
    """
    vehicles = trajectories.groupBy("orig", "name").agg(count("*").alias("row_count"))
    origin_counts = vehicles.groupBy("orig").agg(count("*").alias("origin_vehicles"))
    hashed = vehicles.withColumn(
        "ticket", xxhash64(lit(seed).cast("long"), "orig", "name")
    )
    hash_bucket = shiftright("ticket", 52)
    ranked = with_running_total(
        hashed, ["orig"], ["ticket", "name"], hash_bucket, "rank"
    )
    sample_size = ceil(col("origin_vehicles") / one_in)
    return (
        null_safe_join(ranked, origin_counts, "orig")
        .filter(col("rank") <= sample_size)
        .select(
            "orig",
            "name",
            "origin_vehicles",
            (col("origin_vehicles") / sample_size).alias("weight"),
            "row_count",
        )
    )


def simplify_trajectories(
    trajectories: DataFrame,
    tolerance: float,
    stretch_readings: int = READINGS_PER_CHUNK,
) -> DataFrame:
    """Reduce each visit to the fewest readings from which the rest can be interpolated.

    Every dropped reading is within ``tolerance`` metres of the line between the retained readings
    on either side. Spark groups the readings into visits, which are simplified in Arrow batches.

    Visits are processed in chunks of about ``stretch_readings`` readings to bound the row size for
    very long visits. A second pass merges the chunks of a visit: it selects among their retained
    readings and checks each line segment against the convex hulls of the dropped readings, which
    impose the same constraints as the readings themselves. This pass cannot select a vertex that
    no chunk retained, so the result may have slightly more readings than the minimum.
    """
    tolerance = max(tolerance - _EPSILON_METRES, 0.0)
    slice_window = Window.partitionBy("name", "slice").orderBy("t")
    link_change_flag = when(col("link") == lag("link").over(slice_window), 0).otherwise(
        1
    )
    reading = struct("t", "x", lit(True).alias("eligible"))
    segments = (
        get_location_readings(trajectories)
        .withColumn("slice", slice_index("t", _MAX_SEGMENT_SECONDS))
        .withColumns(
            {
                "entered": link_change_flag,
                "closes": lead("t").over(slice_window).isNull(),
            }
        )
        .withColumn("piece", F.sum("entered").over(slice_window))
        .groupBy("name", "slice", "piece", "link")
        .agg(collect_list(reading).alias("readings"), bool_or("closes").alias("closes"))
    )

    # Only the first and last segments of a slice can belong to a visit that spans slices.
    is_first_segment = col("piece") == 1
    visit_keys = ("name", "zone", "visit", "link")
    zone_window = Window.partitionBy("name", "zone").orderBy("slice", "piece")
    continues_visit = is_first_segment & (col("link") == lag("link").over(zone_window))
    visit_window = Window.partitionBy(*visit_keys)
    reading_count = size("readings")
    preceding_count = (
        F.sum(reading_count).over(visit_window.orderBy("slice")) - reading_count
    )
    merged_readings = sort_array(flatten(collect_list("readings"))).alias("readings")
    chunks = (
        segments.withColumn(
            "zone", when(~(is_first_segment | col("closes")), col("slice"))
        )
        .withColumn("starts", when(continues_visit, 0).otherwise(1))
        .withColumn("visit", F.sum("starts").over(zone_window))
        .withColumn("stretch", floor(preceding_count / stretch_readings))
        .withColumn("is_partial", F.max("stretch").over(visit_window) > 0)
        .groupBy(*visit_keys, "stretch", "is_partial")
        .agg(merged_readings, lit(True).alias("is_due"))
    )
    simplified_chunks = chunks.mapInArrow(_make_simplifier(tolerance), chunks.schema)
    visits = simplified_chunks.groupBy(*visit_keys).agg(
        merged_readings,
        bool_or("is_partial").alias("is_due"),
        lit(False).alias("is_partial"),
    )
    simplified_visits = visits.mapInArrow(_make_simplifier(tolerance), visits.schema)
    return simplified_visits.select("name", "link", inline("readings")).select(
        "name", "t", "link", "x"
    )


def _make_simplifier(
    tolerance: float,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build an Arrow function that reduces each row's ``readings`` to the fewest line segments.

    It uses breadth-first search. A segment is valid if it ends at an ``eligible`` reading and
    passes within the tolerance of every reading it skips. Rows with ``is_partial`` set also retain
    the convex hulls of the skipped readings, marked as ineligible. Rows without ``is_due`` set pass
    through unchanged. The returned function uses nothing from this package, so executors need not
    have it installed.
    """

    def find_bfs_parents(
        t: np.ndarray,
        x: np.ndarray,
        eligible: np.ndarray,
        first_indices: np.ndarray,
        row_end: np.ndarray,
    ) -> np.ndarray:
        parent = np.full(len(t), -1)
        frontier = parent[first_indices] = first_indices
        while len(frontier):
            start = frontier
            end = frontier
            reached = [frontier[:0]]
            min_slope = np.full(len(start), -np.inf)
            max_slope = np.full(len(start), np.inf)
            while (
                active := (end < row_end[start])
                & (min_slope <= max_slope)
                & (parent[row_end[start]] < 0)
            ).any():
                start = start[active]
                end = end[active] + 1
                min_slope = min_slope[active]
                max_slope = max_slope[active]
                dt, dx = t[end] - t[start], x[end] - x[start]
                within_tolerance = (min_slope <= dx / dt) & (dx / dt <= max_slope)
                discovered = within_tolerance & eligible[end] & (parent[end] < 0)
                parent[end[discovered]] = start[discovered]
                reached.append(end[discovered])
                min_slope = np.maximum(min_slope, (dx - tolerance) / dt)
                max_slope = np.minimum(max_slope, (dx + tolerance) / dt)
            frontier = np.concatenate(reached)
        return parent

    def find_upper_hulls(
        t: list[int], x: list[float], selected: list[bool]
    ) -> list[int]:
        """Return the upper convex hull's vertex indices between consecutive selected readings."""
        hull = []
        for i in range(len(t)):
            while hull and not selected[top := hull[-1]]:
                t0, x0 = t[hull[-2]], x[hull[-2]]
                if (x[top] - x0) * (t[i] - t0) > (x[i] - x0) * (t[top] - t0):
                    break
                hull.pop()
            hull.append(i)
        return hull

    def simplify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reading_lists = batch["readings"]
            should_simplify, is_partial = (
                batch[name].to_numpy(False) for name in ("is_due", "is_partial")
            )
            sizes = reading_lists.value_lengths().to_numpy()
            t, x, eligible = (
                field.to_numpy(False) for field in reading_lists.flatten().flatten()
            )
            row_indices = np.repeat(np.arange(len(sizes)), sizes)
            last_indices = np.cumsum(sizes) - 1
            first_indices = last_indices - sizes + 1
            parent = find_bfs_parents(
                t,
                x,
                eligible,
                first_indices[should_simplify],
                last_indices[row_indices],
            )
            selected = ~should_simplify[row_indices]
            cursors = last_indices[should_simplify]
            while len(cursors):
                selected[cursors] = True
                cursors = parent[cursors][parent[cursors] != cursors]
            output_mask = selected.copy()
            for span in map(
                slice, first_indices[is_partial], last_indices[is_partial] + 1
            ):
                for signed_x in (x[span], -x[span]):
                    output_mask[span][
                        find_upper_hulls(
                            t[span].tolist(), signed_x.tolist(), selected[span].tolist()
                        )
                    ] = 1
            readings = pa.StructArray.from_arrays(
                [t, x, selected], type=reading_lists.type.value_type
            )
            offsets = np.append(0, np.cumsum(output_mask)[last_indices])
            simplified = type(reading_lists).from_arrays(
                offsets, readings.filter(pa.array(output_mask)), reading_lists.type
            )
            yield batch.set_column(
                batch.schema.get_field_index("readings"), "readings", simplified
            )

    return simplify_batches


@job
def sample_vehicles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    one_in: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Save full trajectories for a reproducible sample of each origin's vehicles (default 10%)."""
    folder = resolve_output_folder(spark, out_dir, "sample")
    trajectories = read_table(spark, data_dir, "trajectories")
    sampled = save_table(
        sample_vehicles_by_origin(trajectories, one_in, seed), f"{folder}/vehicles"
    )
    save_table(
        null_safe_join(trajectories, sampled, ["orig", "name"], "left_semi"),
        f"{folder}/trajectories",
    )
    return sampled


@job
def compress_trajectories(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tolerance: float = 10.0,
) -> DataFrame:
    """Save only the readings needed to recover every position within a tolerance (default 10 m)."""
    simplified = simplify_trajectories(
        read_table(spark, data_dir, "trajectories"), tolerance
    )
    return save_table(simplified, resolve_output_folder(spark, out_dir, "thinned"))
