"""Live tables of road link metrics.

Each ``start_*`` function starts a stream that stores its tables and checkpoint under ``folder``.
Calling it again with the same folder resumes from the checkpoint.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    isnotnull,
    last,
    lit,
    try_divide,
    when,
    window,
)

from roadbeat.catalog import job
from roadbeat.functions.readings import finite_or_null, is_congested, is_valid_reading
from roadbeat.functions.times import MINUTE, period_start, utc_date
from roadbeat.operators.columns import filter_valid_event_time
from roadbeat.operators.extremes import extremes_agg_exprs, flatten_extremes
from roadbeat.operators.joins import null_safe_join
from roadbeat.operators.link_stats import (
    merge_total_exprs,
    aggregate_by_link_and_time,
    mean_speed,
    partial_total_exprs,
)
from roadbeat.operators.positions import decode
from roadbeat.operators.trajectories import join_roads
from roadbeat.sources.tables import read_table, stream_table
from roadbeat.sources.topics import open_position_topic
from roadbeat.streaming.batches import cached, build_period_filter
from roadbeat.streaming.totals import added_to, hour_of
from roadbeat.streaming.upsert_table import LiveTable, UpsertTable, start_live_table
from roadbeat.workspace import materialize, resolve_output_folder

# Minimum number of readings per link and minute required to raise an alert.
_ALERT_READINGS = 5
_REPORT_SECONDS = 5 * MINUTE

# Sum and count stored alongside a mean speed, so later batches can update it incrementally.
_SPEED_SUM_AGGS = {"_speed_sum": F.sum, "_speed_n": F.sum}
_HOURLY_SUMS_SCHEMA = "_speed_sum DOUBLE, _speed_n BIGINT, hour BIGINT"


def _parse_link_speeds(messages: DataFrame) -> DataFrame:
    """Parse ``event_time``, ``link`` and ``speed``, dropping rows without a valid time or link."""
    positions = decode(messages, ("time", "link", "speed")).filter(isnotnull("link"))
    return filter_valid_event_time(positions).select(
        "event_time", "link", col("speed").cast("double")
    )


def _speed_aggregates() -> list[Column]:
    return [
        F.sum(finite_or_null("speed")).alias("_speed_sum"),
        count(finite_or_null("speed")).alias("_speed_n"),
    ]


def _mean_speed() -> Column:
    return try_divide("_speed_sum", "_speed_n")


def _aggregate_by_minute(positions: DataFrame) -> DataFrame:
    return (
        positions.filter(is_valid_reading("speed"))
        .groupBy("link", period_start("event_time", MINUTE).alias("minute_start"))
        .agg(*_speed_aggregates())
        .select("*", hour_of("minute_start"))
    )


def start_link_windows(
    messages: DataFrame, folder: str, interval: float | None = None
) -> LiveTable:
    """Maintain count and speed per link over one-minute windows that slide every 30 seconds."""
    table = UpsertTable(
        f"{folder}/windows",
        "link STRING, window_start TIMESTAMP, vcount BIGINT, vspeed DOUBLE, max_speed DOUBLE, "
        + _HOURLY_SUMS_SCHEMA,
        ("link", "window_start"),
        divided_by="hour",
    )
    merge_aggs = {"vcount": F.sum, "max_speed": F.max, **_SPEED_SUM_AGGS}

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_totals = (
            batch_df.groupBy("link", window("event_time", "60 seconds", "30 seconds"))
            .agg(
                count("*").alias("vcount"),
                F.max(finite_or_null("speed")).alias("max_speed"),
                *_speed_aggregates(),
            )
            .select(
                "*", col("window.start").alias("window_start"), hour_of("window.start")
            )
        )
        with added_to(table, batch_totals, batch_id, merge_aggs) as totals:
            table.upsert(totals.withColumn("vspeed", _mean_speed()), batch_id)

    return start_live_table(
        _parse_link_speeds(messages), table, process_batch, folder, interval
    )


def start_congestion_alerts(
    messages: DataFrame, roads: DataFrame, folder: str, interval: float | None = None
) -> LiveTable:
    """Maintain an alert per congested link and minute, retracted if later data invalidates it."""
    keys = ("link", "minute_start")
    key_schema = "link STRING, minute_start TIMESTAMP"
    minutes_table = UpsertTable(
        f"{folder}/minutes", f"{key_schema}, {_HOURLY_SUMS_SCHEMA}", keys, "hour"
    )
    alerts_table = UpsertTable(
        f"{folder}/alerts",
        f"{key_schema}, readings BIGINT, mean_speed DOUBLE, speed_ratio DOUBLE, hour BIGINT",
        keys,
        divided_by="hour",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with added_to(
            minutes_table, _aggregate_by_minute(batch_df), batch_id, _SPEED_SUM_AGGS
        ) as totals, cached(totals):
            minutes_table.upsert(totals, batch_id)
            mean_speeds = totals.withColumns(
                {"readings": col("_speed_n"), "mean_speed": _mean_speed()}
            )
            # Reading counts only increase, so a minute below the threshold has no alert to retract.
            eligible_minutes = mean_speeds.filter(col("readings") >= _ALERT_READINGS)
            candidates = join_roads(eligible_minutes, roads, "free_flow_speed")
            alerts = candidates.filter(is_congested("mean_speed")).withColumn(
                "speed_ratio", col("mean_speed") / col("free_flow_speed")
            )
            alerts_table.upsert(
                alerts, batch_id, remove=candidates.filter(~is_congested("mean_speed"))
            )

    return start_live_table(
        _parse_link_speeds(messages), alerts_table, process_batch, folder, interval
    )


def start_live_report(
    messages: DataFrame, folder: str, interval: float | None = None
) -> LiveTable:
    """Maintain a report of the least-occupied and the fastest link per five-minute window.

    A late message can change which (time, link) group ranks first, so all groups are stored in a
    second table. Each batch recomputes the reports of its affected windows from that table.
    """
    groups_table = UpsertTable(
        f"{folder}/groups",
        "window_start TIMESTAMP, event_time TIMESTAMP, link STRING, vcount BIGINT, vspeed DOUBLE, "
        + _HOURLY_SUMS_SCHEMA,
        ("window_start", "event_time", "link"),
        divided_by="hour",
    )
    reports_table = UpsertTable(
        f"{folder}/reports",
        "window_start TIMESTAMP, group_count BIGINT, min_link STRING, min_vcount BIGINT, "
        "max_link STRING, max_vspeed DOUBLE",
        ("window_start",),
    )
    spark = messages.sparkSession
    merge_aggs = {"vcount": F.sum, **_SPEED_SUM_AGGS}

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_totals = (
            batch_df.groupBy("event_time", "link")
            .agg(count("*").alias("vcount"), *_speed_aggregates())
            .withColumn("window_start", period_start("event_time", _REPORT_SECONDS))
            .select("*", hour_of("event_time"))
        )
        with added_to(
            groups_table, batch_totals, batch_id, merge_aggs
        ) as totals, cached(totals):
            groups_table.upsert(totals.withColumn("vspeed", _mean_speed()), batch_id)
            stored_groups = groups_table.read(
                spark, within=build_period_filter(totals, "hour")
            )
            window_groups = null_safe_join(
                stored_groups, totals.select("window_start").distinct(), "window_start"
            )
            reports = window_groups.groupBy("window_start").agg(
                *extremes_agg_exprs(window_groups)
            )
            columns = [
                "window_start",
                col("candidates").alias("group_count"),
                *flatten_extremes(),
            ]
            reports_table.upsert(reports.select(*columns), batch_id)

    return start_live_table(
        _parse_link_speeds(messages), reports_table, process_batch, folder, interval
    )


def usual_speeds(stats: DataFrame) -> DataFrame:
    """Return each link's cumulative mean speed through each ``day`` with data, as ``usual_speed``."""
    # Each window partition holds only one row per day.
    cumulative_window = Window.partitionBy("link").orderBy("day")
    speed_sum, weight = (
        F.sum(name).over(cumulative_window) for name in ("speed_sum", "speed_weight")
    )
    return (
        filter_valid_event_time(
            stats.filter(isnotnull("link") & is_valid_reading("vspeed"))
        )
        .groupBy("link", utc_date("event_time").alias("day"))
        .agg(*partial_total_exprs(col("vspeed")))
        .select("link", "day", try_divide(speed_sum, weight).alias("usual_speed"))
    )


def _get_historical_speeds(link_days: DataFrame, history: DataFrame) -> DataFrame:
    """As-of join each ``link`` and ``day`` to the latest ``usual_speed`` before that day."""
    # A live row sorts before the same day's history row, so it is forward-filled from earlier days.
    as_of_window = Window.partitionBy("link").orderBy("day", "is_history")
    link_history = history.join(link_days, "link", "left_semi").withColumn(
        "is_history", lit(True)
    )
    return (
        link_history.unionByName(
            link_days.withColumn("is_history", lit(False)), allowMissingColumns=True
        )
        .withColumn(
            "usual_speed", last("usual_speed", ignorenulls=True).over(as_of_window)
        )
        .filter("NOT is_history")
        .drop("is_history")
    )


def start_speed_vs_history(
    positions: DataFrame, stats: DataFrame, folder: str, interval: float | None = None
) -> LiveTable:
    """Compare each link's live speed per minute with its mean over all earlier days in ``stats``."""
    table = UpsertTable(
        f"{folder}/comparison",
        "link STRING, minute_start TIMESTAMP, readings BIGINT, live_speed DOUBLE, "
        f"usual_speed DOUBLE, speed_ratio DOUBLE, {_HOURLY_SUMS_SCHEMA}",
        ("link", "minute_start"),
        divided_by="hour",
    )
    history = materialize(usual_speeds(stats), "usual-speeds")
    derived_cols = {
        "readings": col("_speed_n"),
        "live_speed": _mean_speed(),
        "day": utc_date("minute_start"),
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with added_to(
            table, _aggregate_by_minute(batch_df), batch_id, _SPEED_SUM_AGGS
        ) as totals, cached(totals):
            live_speeds = totals.withColumns(derived_cols)
            historical_speeds = _get_historical_speeds(
                live_speeds.select("link", "day").distinct(), history
            )
            comparison = null_safe_join(
                live_speeds, historical_speeds, ["link", "day"], "left"
            )
            ratio = try_divide("live_speed", "usual_speed")
            table.upsert(comparison.withColumn("speed_ratio", ratio), batch_id)

    readings = filter_valid_event_time(positions.filter(isnotnull("link"))).select(
        "event_time", "link", "speed"
    )
    return start_live_table(readings, table, process_batch, folder, interval)


def start_merged_statistics(
    messages: DataFrame, stats: DataFrame, folder: str, interval: float | None = None
) -> LiveTable:
    """Upsert the messages into a table seeded from ``stats``, with one row per time and link.

    Each batch adds its totals to the rows as they were before that batch, so retries are
    idempotent. ``change`` indicates whether a row came from the store, the stream, or both.
    """
    table = UpsertTable(
        f"{folder}/statistics",
        "event_time TIMESTAMP, link STRING, vcount BIGINT, vspeed DOUBLE, change STRING, "
        "speed_sum DOUBLE, speed_weight BIGINT, event_date DATE",
        ("event_time", "link"),
        divided_by="event_date",
    )
    derived_cols = {"vspeed": mean_speed(), "event_date": utc_date("event_time")}
    spark = messages.sparkSession
    if not table.is_started(spark):
        seed = aggregate_by_link_and_time(stats, finite_or_null("vspeed")).withColumn(
            "change", lit("unchanged")
        )
        table.upsert(seed.withColumns(derived_cols), batch_id=-1)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_totals = (
            batch_df.withColumn("vcount", lit(1))
            .groupBy(utc_date("event_time").alias("event_date"), *table.keys)
            .agg(*partial_total_exprs(finite_or_null("speed")))
        )
        with cached(batch_totals):
            partition_filter = build_period_filter(batch_totals, "event_date")
            stored_totals = table.read(spark, before=batch_id, within=partition_filter)
            matched_totals = stored_totals.join(
                batch_totals, list(table.keys), "left_semi"
            )
            was_seeded = bool_or(col("change") != "inserted")
            change_type = when(was_seeded, "updated").otherwise("inserted")
            totals = (
                matched_totals.unionByName(batch_totals, allowMissingColumns=True)
                .groupBy(*table.keys)
                .agg(*merge_total_exprs(), change_type.alias("change"))
            )
            table.upsert(totals.withColumns(derived_cols), batch_id)

    return start_live_table(
        _parse_link_speeds(messages), table, process_batch, folder, interval
    )


@job
def stream_link_windows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each link's vehicle count and speed over sliding one-minute windows."""
    folder = resolve_output_folder(spark, out_dir, "link-windows")
    return start_link_windows(
        open_position_topic(data_dir).subscribe(spark), folder
    ).final()


@job
def stream_congestion_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain alerts for links whose live mean speed is below half their free-flow speed."""
    folder = resolve_output_folder(spark, out_dir, "congestion-alerts")
    roads = read_table(spark, data_dir, "road_links")
    return start_congestion_alerts(
        open_position_topic(data_dir).subscribe(spark), roads, folder
    ).final()


@job
def stream_live_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a link report per five-minute window, directly from the topic."""
    folder = resolve_output_folder(spark, out_dir, "live-report")
    return start_live_report(
        open_position_topic(data_dir).subscribe(spark), folder
    ).final()


@job
def stream_speed_vs_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a comparison of each link's live speed with its historical mean."""
    folder = resolve_output_folder(spark, out_dir, "speed-vs-history")
    positions = stream_table(spark, data_dir, "raw_positions")
    stats = read_table(spark, data_dir, "link_stats")
    return start_speed_vs_history(positions, stats, folder).final()


@job
def upsert_link_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the topic into a copy of the statistics store that keeps one row per time and link."""
    folder = resolve_output_folder(spark, out_dir, "merged-statistics")
    stats = read_table(spark, data_dir, "link_stats")
    merged = start_merged_statistics(
        open_position_topic(data_dir).subscribe(spark), stats, folder
    )
    return merged.final().drop("speed_sum", "speed_weight")
