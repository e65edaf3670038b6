"""A live table of feed health metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, unix_seconds

from roadbeat.catalog import job
from roadbeat.functions.times import MINUTE, period_start
from roadbeat.plans.feed.validation import validate_messages
from roadbeat.plans.stores.audits import LATE_SECONDS
from roadbeat.sources.topics import open_position_topic
from roadbeat.streaming.totals import added_to, hour_of
from roadbeat.streaming.upsert_table import LiveTable, UpsertTable, start_live_table
from roadbeat.workspace import resolve_output_folder


def maintain_feed_health(
    messages: DataFrame, folder: str, interval: float | None = None
) -> LiveTable:
    """Maintain total, rejected and late message counts per partition and arrival minute."""
    table = UpsertTable(
        f"{folder}/health",
        "msg_partition BIGINT, minute_start TIMESTAMP, messages BIGINT, rejected BIGINT, "
        "late BIGINT, max_delay BIGINT, hour BIGINT",
        ("msg_partition", "minute_start"),
        divided_by="hour",
    )
    merge_aggs = {
        "messages": F.sum,
        "rejected": F.sum,
        "late": F.sum,
        "max_delay": F.max,
    }
    validated_messages = validate_messages(messages).select(
        "msg_partition",
        period_start("broker_ts", MINUTE).alias("minute_start"),
        hour_of("broker_ts"),
        "reason",
        (unix_seconds("broker_ts") - unix_seconds("event_time")).alias("delay"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_totals = batch_df.groupBy(*table.keys, "hour").agg(
            count("*").alias("messages"),
            count("reason").alias("rejected"),
            count_if(col("delay") > LATE_SECONDS).alias("late"),
            F.max("delay").alias("max_delay"),
        )
        with added_to(table, batch_totals, batch_id, merge_aggs) as totals:
            table.upsert(totals, batch_id)

    return start_live_table(validated_messages, table, process_batch, folder, interval)


@job
def stream_feed_health(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain rejected and late message counts per partition and minute for producer alerting."""
    folder = resolve_output_folder(spark, out_dir, "feed-health")
    return maintain_feed_health(
        open_position_topic(data_dir).subscribe(spark), folder
    ).final()
