"""Streaming events that depend on the order of a vehicle's readings: link changes and stalls.

A late or corrected reading can create or retract an event at any point in the past, so each
vehicle's readings are kept as state, partitioned by hour. A batch recomputes and replaces the
results of only the vehicle slices, (vehicle, hour) pairs, that it affects. Readings and results are
compacted every few batches, so each hour ends up as one folder however many batches wrote to it.
"""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    isnotnull,
    sequence,
    struct,
    timestamp_seconds,
)

from roadbeat.catalog import job
from roadbeat.functions.readings import STATIONARY_SPEED, is_valid_reading
from roadbeat.functions.times import MINUTE
from roadbeat.operators.columns import get_column_type
from roadbeat.operators.joins import null_safe_join
from roadbeat.operators.sequences import (
    SLICE_WIDTH,
    merge_partial_runs,
    find_partial_runs,
    slice_index,
    with_previous_within,
)
from roadbeat.operators.trajectories import join_roads, with_junction
from roadbeat.sources.stores import ParquetStore
from roadbeat.sources.tables import read_table, stream_table
from roadbeat.streaming.batches import cached, build_period_filter
from roadbeat.streaming.compaction import CompactionPolicy, Compactor, StreamProgress
from roadbeat.streaming.live_vehicles import TRIP_GAP_SECONDS, filter_valid_positions
from roadbeat.streaming.upsert_table import LiveTable, UpsertTable, start_live_table
from roadbeat.workspace import resolve_output_folder

# A stall lasts at least a minute, with no more than half a minute between its readings.
_STALL_SECONDS = MINUTE
_STALL_GAP_SECONDS = 30


@dataclass(frozen=True)
class _VehicleSlices:
    """A set of (``name``, ``slice``) pairs, with a partition-pruning filter for their hours."""

    pairs: DataFrame
    hours: Column

    def select_from(self, rows: DataFrame) -> DataFrame:
        return null_safe_join(
            rows.filter(self.hours), self.pairs, ["name", "slice"], "left_semi"
        )

    def read(self, table: UpsertTable, before: int | None = None) -> DataFrame:
        return self.select_from(
            table.read(self.pairs.sparkSession, before, within=self.hours)
        )


@contextmanager
def _vehicle_slices(
    rows: DataFrame, first: Column, last: Column
) -> Iterator[_VehicleSlices]:
    """Yield the slices of each row's vehicle from hour ``first`` to hour ``last``, inclusive."""
    hours = explode(sequence(first, last)).alias("slice")
    with cached(rows.select("name", hours).distinct()) as pairs:
        yield _VehicleSlices(pairs, build_period_filter(pairs, "slice"))


def _vehicle_slices_around(
    readings: DataFrame, before: int = 0, after: int = 0
) -> AbstractContextManager[_VehicleSlices]:
    """Return the slices that cover each reading, padded by ``before`` and ``after`` seconds."""
    return _vehicle_slices(
        readings,
        slice_index(col("second") - before),
        slice_index(col("second") + after),
    )


class _ReadingLog:
    """A persistent log of a stream's readings, storing the given fields.

    Compaction keeps only the latest version of each reading, as no event depends on older ones.
    """

    def __init__(
        self, folder: str, readings: DataFrame, *fields: str, fold_every: int
    ) -> None:
        fields_ddl = ", ".join(
            f"{name} {get_column_type(readings, name)}" for name in ("doc_id", *fields)
        )
        schema = f"name STRING, second BIGINT, {fields_ddl}, slice BIGINT"
        self._store = ParquetStore(f"{folder}/readings", schema, divided_by="slice")
        self._fields, self._committed = fields, -1
        # Late readings can arrive for any hour, so treat a partition as closed once it is idle.
        self._compactor = Compactor(
            readings.sparkSession,
            {self._store: self._last_stored},
            lambda: StreamProgress(self._committed, lambda hour: True),
            CompactionPolicy(fold_every, quiet_batches=fold_every, grace_seconds=0),
        )

    def add(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch to the log and return its rows, read back from storage."""
        self._committed = batch_id - 1
        self._compactor.compact_before(batch_id)
        rows = batch_df.select("name", "second", "doc_id", *self._fields)
        self._store.append(rows.withColumn("slice", slice_index("second")), batch_id)
        return self._store.read_batch(batch_df.sparkSession, batch_id)

    def last_versions(self, slices: _VehicleSlices) -> DataFrame:
        """Return the latest reading, by ``doc_id``, per vehicle and second in the given slices."""
        readings = slices.select_from(
            self._store.read_within(slices.pairs.sparkSession, slices.hours)
        )
        return self._last_stored(readings).drop("slice")

    def _last_stored(self, readings: DataFrame) -> DataFrame:
        return (
            readings.groupBy("name", "second")
            .agg(F.max(struct("doc_id", *self._fields)).alias("last"))
            .select("name", "second", "last.*", slice_index("second").alias("slice"))
        )


def keep_link_changes(
    positions: DataFrame,
    roads: DataFrame,
    folder: str,
    interval: float | None = None,
    fold_every: int = CompactionPolicy.every,
) -> LiveTable:
    """Maintain an event for each move of a vehicle to another road link within one trip."""
    reading_log = _ReadingLog(folder, positions, "link", fold_every=fold_every)
    events_table = UpsertTable(
        f"{folder}/changes",
        "name STRING, event_time TIMESTAMP, previous_time TIMESTAMP, from_link STRING, "
        "to_link STRING, connected BOOLEAN, slice BIGINT",
        ("name", "event_time"),
        divided_by="slice",
        snapshot_every=fold_every,
    )
    max_gap = TRIP_GAP_SECONDS - 1

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_readings = reading_log.add(join_roads(batch_df, roads), batch_id)
        # A reading affects the next reading's event, which may fall in the following hour.
        with _vehicle_slices_around(new_readings, after=max_gap) as affected_slices:
            hour_starts = affected_slices.pairs.withColumn(
                "second", col("slice") * SLICE_WIDTH
            )
            with _vehicle_slices_around(
                hour_starts, before=max_gap
            ) as slices_with_lookback:
                changes = _find_link_changes(
                    reading_log.last_versions(slices_with_lookback), roads, max_gap
                )
                stale_events = affected_slices.read(events_table, before=batch_id)
                events_table.upsert(
                    affected_slices.select_from(changes), batch_id, remove=stale_events
                )

    return start_live_table(
        filter_valid_positions(positions), events_table, process_batch, folder, interval
    )


def _find_link_changes(
    readings: DataFrame, roads: DataFrame, max_gap: int
) -> DataFrame:
    with_previous = with_previous_within(
        readings, ["name"], "second", ["second", "link"], reach=max_gap
    )
    changes = with_previous.filter(col("link") != col("previous.link")).select(
        "name",
        timestamp_seconds("second").alias("event_time"),
        timestamp_seconds("previous.second").alias("previous_time"),
        col("previous.link").alias("from_link"),
        col("link").alias("to_link"),
        slice_index("second").alias("slice"),
    )
    is_connected = col("left_at") == col("joined_at")
    return with_junction(changes, roads).withColumn("connected", is_connected)


def keep_stalls(
    positions: DataFrame,
    folder: str,
    interval: float | None = None,
    fold_every: int = CompactionPolicy.every,
) -> LiveTable:
    """Maintain an alert for each time a vehicle is stationary on one link for at least a minute.

    Ongoing stalls are included. A stall can span many hours, so its partial run in each slice is
    stored, and its time range is written to every hourly partition it covers. The stalls near a
    batch's slices can then be rebuilt from the partial runs of only the hours they span.
    """
    valid_readings = filter_valid_positions(
        positions.filter(isnotnull("link") & is_valid_reading("speed"))
    )
    valid_readings = valid_readings.withColumn(
        "standing", col("speed") < STATIONARY_SPEED
    )
    reading_log = _ReadingLog(
        folder, valid_readings, "link", "position", "standing", fold_every=fold_every
    )
    create_hourly_table = partial(
        UpsertTable, divided_by="slice", snapshot_every=fold_every
    )
    partial_runs_table = create_hourly_table(
        f"{folder}/pieces",
        "name STRING, slice BIGINT, first BIGINT, last BIGINT, link STRING, readings BIGINT, "
        "place STRUCT<second: BIGINT, position: FLOAT>, opens BOOLEAN, closes BOOLEAN",
        ("name", "first"),
    )
    extents_table = create_hourly_table(
        f"{folder}/extents",
        "name STRING, first BIGINT, last BIGINT, slice BIGINT",
        ("name", "first"),
    )
    stalls_table = create_hourly_table(
        f"{folder}/stalls",
        "name STRING, start_time TIMESTAMP, end_time TIMESTAMP, link STRING, readings BIGINT, "
        "position FLOAT, slice BIGINT",
        ("name", "start_time"),
    )
    run_options = {"max_gap": _STALL_GAP_SECONDS, "measures": {"place": F.min}}
    meets_min_duration = col("last") - col("first") >= _STALL_SECONDS
    near_slice_boundary = slice_index(col("first") - _STALL_GAP_SECONDS) != slice_index(
        col("last") + _STALL_GAP_SECONDS
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with _vehicle_slices_around(
            reading_log.add(batch_df, batch_id)
        ) as affected_slices:
            readings = reading_log.last_versions(affected_slices)
            readings = readings.withColumn("place", struct("second", "position"))
            partial_runs = find_partial_runs(
                readings, ["name"], "second", same=["link", "standing"], **run_options
            )
            partial_runs_table.upsert(
                partial_runs.filter(
                    col("standing") & (meets_min_duration | near_slice_boundary)
                ),
                batch_id,
                remove=affected_slices.read(partial_runs_table, before=batch_id),
            )
            with _vehicle_slices(
                affected_slices.pairs, col("slice") - 1, col("slice") + 1
            ) as nearby_slices:
                nearby_extents = nearby_slices.read(extents_table, before=batch_id)
                nearby_extents = nearby_extents.select(
                    "name", "first", "last"
                ).distinct()
                vehicle_hours = nearby_slices.pairs.unionByName(
                    _explode_by_hour(nearby_extents).select("name", "slice")
                )
                with _vehicle_slices(
                    vehicle_hours, col("slice"), col("slice")
                ) as required_slices:
                    stored_runs = required_slices.read(partial_runs_table)
                    stalls = merge_partial_runs(
                        stored_runs, ["name"], same=["link"], **run_options
                    ).filter(meets_min_duration)
                    replace_stalls(
                        _find_affected_stalls(stalls, affected_slices),
                        _find_affected_stalls(nearby_extents, affected_slices),
                        batch_id,
                    )

    def replace_stalls(
        new_stalls: DataFrame, old_stalls: DataFrame, batch_id: int
    ) -> None:
        key_cols = {
            "start_time": timestamp_seconds("first"),
            "slice": slice_index("first"),
        }
        value_cols = {
            "end_time": timestamp_seconds("last"),
            "position": col("place.position"),
        }
        with cached(new_stalls), cached(old_stalls):
            extents_table.upsert(
                _explode_by_hour(new_stalls),
                batch_id,
                remove=_explode_by_hour(old_stalls),
            )
            stalls_table.upsert(
                new_stalls.withColumns(key_cols | value_cols),
                batch_id,
                remove=old_stalls.withColumns(key_cols),
            )

    return start_live_table(
        valid_readings, stalls_table, process_batch, folder, interval
    )


def _explode_by_hour(stalls: DataFrame, margin: int = 0) -> DataFrame:
    """Explode each stall into one row per hour it overlaps, padded by ``margin`` seconds."""
    hours = sequence(
        slice_index(col("first") - margin), slice_index(col("last") + margin)
    )
    return stalls.withColumn("slice", explode(hours))


def _find_affected_stalls(stalls: DataFrame, slices: _VehicleSlices) -> DataFrame:
    """Return the stalls that a reading in one of the slices could extend, shorten or split."""
    return (
        slices.select_from(_explode_by_hour(stalls, _STALL_GAP_SECONDS))
        .drop("slice")
        .distinct()
    )


@job
def stream_link_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a table of events for vehicles moving from one link to another."""
    folder = resolve_output_folder(spark, out_dir, "link-changes")
    positions = stream_table(spark, data_dir, "raw_positions")
    return keep_link_changes(
        positions, read_table(spark, data_dir, "road_links"), folder
    ).final()


@job
def stream_stalled_vehicles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain alerts for vehicles that are stationary for at least a minute."""
    folder = resolve_output_folder(spark, out_dir, "stalls")
    return keep_stalls(stream_table(spark, data_dir, "raw_positions"), folder).final()
