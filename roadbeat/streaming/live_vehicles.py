"""Live tables of vehicle positions and trips.

Each ``start_*`` function starts a stream that stores its tables and checkpoint under ``folder``.
Calling it again with the same folder resumes from the checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    isnotnull,
    sequence,
    struct,
    timestamp_seconds,
    try_divide,
    unix_seconds,
)

from roadbeat.catalog import job
from roadbeat.functions.readings import valid_reading_or_null
from roadbeat.functions.times import DAY
from roadbeat.operators.columns import filter_valid_event_time, get_column_type
from roadbeat.operators.joins import null_safe_join
from roadbeat.operators.positions import decode
from roadbeat.operators.sequences import slice_index
from roadbeat.sources.tables import stream_table
from roadbeat.sources.topics import open_position_topic
from roadbeat.streaming.batches import cached, build_period_filter
from roadbeat.streaming.upsert_table import LiveTable, UpsertTable, start_live_table
from roadbeat.workspace import resolve_output_folder

# Session gap: a trip ends once a vehicle has no readings for this long.
TRIP_GAP_SECONDS = 120


def filter_valid_positions(positions: DataFrame) -> DataFrame:
    """Keep positions with a name and a valid event time, adding the Unix time as ``second``."""
    valid_positions = filter_valid_event_time(positions.filter(isnotnull("name")))
    return valid_positions.withColumn("second", unix_seconds("event_time"))


def start_first_arrivals(
    messages: DataFrame, folder: str, interval: float | None = None
) -> LiveTable:
    """Deduplicate messages by vehicle and event time, keeping the first to reach the broker.

    ``dropDuplicates`` would keep whichever is read first, which varies with batches and
    partitions, and would hold every key in the state store. Instead each batch is compared with
    the stored rows in the hourly partitions it affects.
    """
    table = UpsertTable(
        f"{folder}/positions",
        "name STRING, event_time TIMESTAMP, broker_ts TIMESTAMP, msg_partition BIGINT, "
        "msg_offset BIGINT, link STRING, position FLOAT, speed FLOAT, hour BIGINT",
        ("name", "event_time"),
        divided_by="hour",
    )
    payload_cols = ("link", "position", "speed")
    join_keys = ["hour", *table.keys]
    arrival_struct = struct("broker_ts", "msg_partition", "msg_offset", *payload_cols)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        grouped = batch_df.groupBy(slice_index("second").alias("hour"), *table.keys)
        with cached(
            grouped.agg(F.min(arrival_struct).alias("first"))
        ) as first_arrivals:
            partition_filter = build_period_filter(first_arrivals, "hour")
            stored_positions = table.read(
                batch_df.sparkSession, before=batch_id, within=partition_filter
            )
            stored_arrivals = stored_positions.select(
                *join_keys, arrival_struct.alias("old")
            )
            upserts = first_arrivals.join(stored_arrivals, join_keys, "left").filter(
                "old IS NULL OR first < old"
            )
            table.upsert(upserts.select(*join_keys, "first.*"), batch_id)

    positions = filter_valid_positions(
        decode(messages, ("name", "time", *payload_cols))
    )
    return start_live_table(positions, table, process_batch, folder, interval)


def start_latest_positions(
    positions: DataFrame, folder: str, interval: float | None = None
) -> LiveTable:
    """Maintain each vehicle's latest position by event time; late rows never replace newer ones."""
    table = UpsertTable(
        f"{folder}/latest",
        f"name STRING, event_time TIMESTAMP, doc_id {get_column_type(positions, 'doc_id')}, link STRING, "
        "position FLOAT, speed FLOAT, first_time TIMESTAMP, updates BIGINT",
        ("name",),
    )
    latest_positions = (
        filter_valid_positions(positions)
        .groupBy("name")
        .agg(
            F.max(struct("event_time", "doc_id", "link", "position", "speed")).alias(
                "newest"
            ),
            F.min("event_time").alias("first_time"),
            count("*").alias("updates"),
        )
        .select("name", "newest.*", "first_time", "updates")
    )
    return start_live_table(latest_positions, table, table.upsert, folder, interval)


def start_trip_sessions(
    positions: DataFrame, folder: str, interval: float | None = None
) -> LiveTable:
    """Sessionize positions into vehicle trips, including open ones; a late row can merge two trips.

    The state is a table of legs, each holding the totals of one trip on one link. A batch merges
    its rows with the legs of trips within the session gap, and replaces those trips. A leg is stored
    in every daily partition its trip spans, so a batch reads only the days it affects.
    """
    legs_table = UpsertTable(
        f"{folder}/legs",
        "name STRING, first BIGINT, last BIGINT, link STRING, row_count BIGINT, speed_sum DOUBLE, "
        "speed_n BIGINT, day BIGINT",
        ("name", "first", "last", "link"),
        divided_by="day",
    )
    trips_table = UpsertTable(
        f"{folder}/trips",
        "name STRING, start_time TIMESTAMP, end_time TIMESTAMP, row_count BIGINT, links BIGINT, "
        "mean_speed DOUBLE, day BIGINT",
        ("name", "start_time"),
        divided_by="day",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with (
            cached(_aggregate_partial_legs(batch_df)) as new_legs,
            cached(_read_affected_legs(legs_table, new_legs, batch_id)) as stored_legs,
            cached(_merge_legs(stored_legs.unionByName(new_legs))) as merged_legs,
        ):
            legs_table.upsert(
                _explode_days(merged_legs), batch_id, remove=_explode_days(stored_legs)
            )
            trips_table.upsert(
                _aggregate_trips(merged_legs),
                batch_id,
                remove=_aggregate_trips(stored_legs),
            )

    return start_live_table(
        filter_valid_positions(positions), trips_table, process_batch, folder, interval
    )


def _aggregate_partial_legs(positions: DataFrame) -> DataFrame:
    """Aggregate by vehicle, link and time bucket; a bucket is too short to hold a session gap."""
    return (
        positions.groupBy(
            "name", "link", slice_index("second", TRIP_GAP_SECONDS).alias("stretch")
        )
        .agg(
            F.min("second").alias("first"),
            F.max("second").alias("last"),
            count("*").alias("row_count"),
            F.sum(valid_reading_or_null("speed")).alias("speed_sum"),
            count(valid_reading_or_null("speed")).alias("speed_n"),
        )
        .drop("stretch")
    )


def _explode_days(spans: DataFrame) -> DataFrame:
    """Explode each row into one row per ``day`` from its ``first`` to its ``last`` second."""
    days = sequence(slice_index("first", DAY), slice_index("last", DAY))
    return spans.withColumn("day", explode(days))


def _read_affected_legs(
    legs_table: UpsertTable, new_legs: DataFrame, batch_id: int
) -> DataFrame:
    """Read stored legs whose trip overlaps the new legs' gap-padded span per vehicle and day."""
    padded_bounds = {
        "first": col("first") - TRIP_GAP_SECONDS,
        "last": col("last") + TRIP_GAP_SECONDS,
    }
    spans = (
        _explode_days(new_legs.withColumns(padded_bounds))
        .groupBy("name", "day")
        .agg(F.min("first").alias("after"), F.max("last").alias("before"))
    )
    stored_legs = legs_table.read(
        spans.sparkSession, before=batch_id, within=build_period_filter(spans, "day")
    )
    candidates = null_safe_join(stored_legs, spans, ["name", "day"])
    return (
        candidates.filter("last > after AND first < before")
        .drop("day", "after", "before")
        .distinct()
    )


def _merge_legs(legs: DataFrame) -> DataFrame:
    """Merge legs that overlap or fall within the session gap into one leg per trip and link."""
    legs = legs.withColumn("stretch", slice_index("first", TRIP_GAP_SECONDS))
    # These windows hold one row per vehicle and time bucket, regardless of message volume.
    vehicle_window = Window.partitionBy("name").orderBy("stretch")
    max_previous_end = F.max("last").over(
        vehicle_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    trip_window = Window.partitionBy("name", "trip")
    trip_bounds = (
        legs.groupBy("name", "stretch")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn("resumes", col("first") - max_previous_end >= TRIP_GAP_SECONDS)
        .withColumn("trip", count_if("resumes").over(vehicle_window))
        .select(
            "name",
            "stretch",
            F.min("first").over(trip_window).alias("first"),
            F.max("last").over(trip_window).alias("last"),
        )
    )
    return (
        null_safe_join(legs.drop("first", "last"), trip_bounds, ["name", "stretch"])
        .groupBy("name", "first", "last", "link")
        .agg(
            *(F.sum(name).alias(name) for name in ("row_count", "speed_sum", "speed_n"))
        )
    )


def _aggregate_trips(legs: DataFrame) -> DataFrame:
    return legs.groupBy(
        "name",
        timestamp_seconds("first").alias("start_time"),
        timestamp_seconds("last").alias("end_time"),
        slice_index("first", DAY).alias("day"),
    ).agg(
        F.sum("row_count").alias("row_count"),
        count("link").alias("links"),
        try_divide(F.sum("speed_sum"), F.sum("speed_n")).alias("mean_speed"),
    )


@job
def stream_dedupe_positions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the topic's positions by vehicle and time, however late a duplicate arrives."""
    folder = resolve_output_folder(spark, out_dir, "first-arrivals")
    first_arrivals = start_first_arrivals(
        open_position_topic(data_dir).subscribe(spark), folder
    )
    return first_arrivals.final().drop("broker_ts")


@job
def stream_latest_positions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the last known position of every vehicle."""
    folder = resolve_output_folder(spark, out_dir, "latest-positions")
    return start_latest_positions(
        stream_table(spark, data_dir, "raw_positions"), folder
    ).final()


@job
def stream_trip_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain every vehicle's trip sessions, each ending after two minutes without readings."""
    folder = resolve_output_folder(spark, out_dir, "trip-sessions")
    return start_trip_sessions(
        stream_table(spark, data_dir, "raw_positions"), folder
    ).final()
