"""Publishing run recovery and data retention for the raw store."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    greatest,
    lit,
    try_divide,
    unix_seconds,
    when,
)

from roadbeat.catalog import job
from roadbeat.functions.readings import finite_or_null
from roadbeat.functions.times import (
    MINUTE,
    floor_to,
    parse_bound,
    period_start,
    utc_date,
)
from roadbeat.operators.columns import filter_valid_event_time, with_event_time
from roadbeat.operators.joins import null_safe_join
from roadbeat.operators.sequences import slice_index, with_previous, with_running_total
from roadbeat.plans.stores.upkeep import last_versions, split_identifiable
from roadbeat.schemas import TICK_SECONDS
from roadbeat.sources.folders import is_complete, glob_paths
from roadbeat.sources.stores import save_partitioned, save_table, write_partitioned
from roadbeat.sources.tables import read_table
from roadbeat.workspace import materialize, resolve_output_folder

# An event-time gap longer than this starts a new publishing run.
_RUN_BREAK_SECONDS = 3600


def run_clock(raw: DataFrame) -> DataFrame:
    """Map each ``event_time`` to its ``run_no`` and tick time ``t``.

    To tolerate clock drift, each step is rounded down to whole ticks, with a minimum of one.
    """
    times = (
        filter_valid_event_time(raw)
        .select("event_time", unix_seconds("event_time").alias("second"))
        .distinct()
    )
    gap = col("second") - col("previous.second")
    is_run_start = coalesce(gap > _RUN_BREAK_SECONDS, lit(True))
    step = when(is_run_start, 0).otherwise(
        greatest(floor_to(gap, TICK_SECONDS), lit(TICK_SECONDS))
    )
    lagged = with_previous(times, [], "second", ["second"])
    hour_bucket = slice_index("second")
    with_run_no = with_running_total(
        lagged, [], ["second"], hour_bucket, "run_no", is_run_start.cast("int")
    )
    with_ticks = with_running_total(
        with_run_no, ["run_no"], ["second"], hour_bucket, "t", step
    )
    return with_ticks.select(
        "event_time", col("run_no").cast("int"), col("t").cast("long")
    )


def _per_position_totals(raw: DataFrame) -> DataFrame:
    """Return each position's contribution to the totals for its minute and link."""
    return with_event_time(raw).select(
        "doc_id",
        period_start("event_time", MINUTE).alias("minute_start"),
        "link",
        lit(1).cast("long").alias("positions"),
        finite_or_null("speed").isNotNull().cast("long").alias("speed_readings"),
        finite_or_null("speed").cast("double").alias("speed_sum"),
    )


def _aggregate_minute_totals(totals: DataFrame) -> DataFrame:
    sums = (
        F.sum(name).alias(name) for name in ("positions", "speed_readings", "speed_sum")
    )
    return totals.groupBy("minute_start", "link").agg(*sums)


def apply_retention(raw: DataFrame, folder: str, cutoff: datetime) -> DataFrame:
    """Roll up rows stored before ``cutoff`` and return totals for the raw and history tiers.

    The first call copies ``raw`` to ``folder``, partitioned by ingestion date. Each newer cutoff
    adds a rollup to the history tier, then deletes the expired raw rows. Any interrupted deletion
    from an earlier call is completed first, so no row is lost or counted twice.
    """
    spark = raw.sparkSession
    store_path = f"{folder}/raw"
    dated = raw.withColumn("stored_day", utc_date("stored_at"))
    if not is_complete(spark, store_path):
        write_partitioned(dated, store_path, "stored_day")

    def read_store() -> DataFrame:
        return spark.read.schema(dated.schema).parquet(store_path)

    def read_expired(cutoff_epoch: int) -> DataFrame:
        cutoff_time = datetime.fromtimestamp(cutoff_epoch, UTC)
        candidates = read_store().filter(col("stored_day") <= cutoff_time.date())
        return candidates.filter(col("stored_at") < cutoff_time)

    def delete_before(cutoff_epoch: int) -> None:
        cutoff_time = datetime.fromtimestamp(cutoff_epoch, UTC)
        staging_dir = f"{folder}/deletions/{cutoff_epoch}"
        if is_complete(spark, f"{staging_dir}/done"):
            return
        # The cutoff day's partition only partly expires, so stage its retained rows before overwriting.
        if not is_complete(spark, f"{staging_dir}/kept"):
            retained = (col("stored_day") == cutoff_time.date()) & (
                col("stored_at") >= cutoff_time
            )
            save_table(read_store().filter(retained), f"{staging_dir}/kept")
        retained = spark.read.schema(dated.schema).parquet(f"{staging_dir}/kept")
        affected_days = {
            day
            for (day,) in read_expired(cutoff_epoch)
            .select("stored_day")
            .distinct()
            .collect()
        }
        for day in affected_days | {cutoff_time.date()}:
            partition_rows = retained.filter(col("stored_day") == day).drop(
                "stored_day"
            )
            save_table(partition_rows, f"{store_path}/stored_day={day}")
        save_table(spark.range(0), f"{staging_dir}/done")

    def list_rollups() -> dict[int, str]:
        markers = glob_paths(spark, f"{folder}/history/*/_SUCCESS")
        return {
            int(path.split("/")[-2]): path.removesuffix("/_SUCCESS") for path in markers
        }

    cutoff_epoch = int(cutoff.timestamp())
    last_cutoff_epoch = max(list_rollups(), default=None)
    if last_cutoff_epoch is not None:
        delete_before(last_cutoff_epoch)
    if last_cutoff_epoch is None or cutoff_epoch > last_cutoff_epoch:
        save_table(
            _aggregate_minute_totals(_per_position_totals(read_expired(cutoff_epoch))),
            f"{folder}/history/{cutoff_epoch}",
        )
        delete_before(cutoff_epoch)

    history = _aggregate_minute_totals(spark.read.parquet(*list_rollups().values()))
    current = _per_position_totals(read_store()).withColumn("tier", lit("raw"))
    return current.unionByName(history.withColumn("tier", lit("history")), True)


@job
def expire_raw_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: str = "01/02/2024 00:00:00",
) -> DataFrame:
    """In a copy of the raw store, replace expired positions with rollups per link and minute."""
    raw = read_table(spark, data_dir, "raw_positions")
    tiers = apply_retention(
        raw, resolve_output_folder(spark, out_dir, "expiry"), parse_bound(cutoff)
    )
    mean_speed = try_divide("speed_sum", "speed_readings").alias("mean_speed")
    keys = ("tier", "doc_id", "minute_start", "link")
    return tiers.select(*keys, "positions", "speed_readings", mean_speed)


@job
def recover_runs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split the raw store into its publishing runs, and rebuild each run's trajectory table."""
    folder = resolve_output_folder(spark, out_dir, "runs")
    raw = read_table(spark, data_dir, "raw_positions")
    identifiable, quarantined = split_identifiable(raw)
    save_table(quarantined, f"{folder}/quarantine")
    run_ticks = materialize(run_clock(raw), "run-clock")
    runs = run_ticks.groupBy("run_no").agg(
        F.min("event_time").alias("run_start"), F.max("event_time").alias("run_end")
    )
    positions = null_safe_join(
        last_versions(identifiable),
        null_safe_join(run_ticks, runs, "run_no"),
        "event_time",
    )
    renames = {
        "origin": "orig",
        "destination": "dest",
        "position": "x",
        "spacing": "s",
        "speed": "v",
    }
    columns = (
        "run_no",
        "run_start",
        "name",
        "orig",
        "dest",
        "t",
        "link",
        "x",
        "s",
        "v",
    )
    positions = positions.withColumnsRenamed(renames).select(*columns)
    trajectories = save_partitioned(positions, f"{folder}/trajectories", "run_no")
    vehicle_counts = trajectories.groupBy("run_no").agg(
        count_distinct("name").alias("vehicles")
    )
    save_table(
        runs.join(vehicle_counts, "run_no", "left").fillna(0, "vehicles"),
        f"{folder}/list",
    )
    return trajectories
