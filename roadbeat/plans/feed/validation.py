"""Validate and profile producer messages against the position schema."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    when,
)

from roadbeat.catalog import job
from roadbeat.functions.payloads import (
    infer_field_types,
    has_value,
    get_schema_signature,
    decode_payload,
)
from roadbeat.operators.columns import with_column_evaluated_once, with_event_time
from roadbeat.operators.positions import flatten, with_payload
from roadbeat.schemas import NUMBER_FIELDS, POSITION_FIELDS
from roadbeat.sources.stores import save_by_outcome
from roadbeat.sources.topics import read_messages_for_parsing
from roadbeat.workspace import resolve_output_folder

_REQUIRED_FIELDS = ("name", "time", "link")


def validate_messages(messages: DataFrame) -> DataFrame:
    """Parse valid messages into typed columns and tag invalid ones with a rejection ``reason``.

    The reason is the first check that fails. A rejected message keeps its original ``value``, so
    it can be fixed and republished.
    """
    parsed = with_payload(messages).withColumns(
        {"is_object": isnotnull("payload")}
        | {f"has_{name}": has_value(col("payload")[name]) for name in NUMBER_FIELDS}
    )
    wrong_type_checks = (col(f"has_{name}") & isnull(name) for name in NUMBER_FIELDS)
    missing_field_checks = (coalesce(name, lit("")) == "" for name in _REQUIRED_FIELDS)
    reason = (
        when(isnull("value") | (length("value") == 0), "empty")
        .when(~col("is_object"), "malformed")
        .when(reduce(or_, wrong_type_checks), "wrong_type")
        .when(reduce(or_, missing_field_checks), "missing_field")
        .when(isnull("event_time"), "bad_time")
    )
    is_valid = isnull("reason")
    typed_columns = (*POSITION_FIELDS, "event_time")
    return (
        with_event_time(flatten(parsed))
        .withColumn("reason", reason)
        .select(
            "msg_partition",
            "msg_offset",
            "broker_ts",
            *(when(is_valid, col(name)).alias(name) for name in typed_columns),
            "reason",
            when(~is_valid, col("value")).alias("value"),
        )
    )


def profile_fields(messages: DataFrame) -> DataFrame:
    """Return the message count and first/last seen times per top-level key and JSON type.

    Messages are pre-aggregated by schema signature, so only one per signature has to be parsed.
    """
    text = col("text")
    decoded = messages.select(
        decode_payload(col("value")).alias("text"),
        lit(1).alias("messages"),
        col("broker_ts").alias("first_seen"),
        col("broker_ts").alias("last_seen"),
    )
    agg_funcs = {"messages": F.sum, "first_seen": F.min, "last_seen": F.max}
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    return (
        with_column_evaluated_once(decoded, "layout", get_schema_signature(text))
        .groupBy("layout", when(isnull("layout"), text))
        .agg(first(text).alias("text"), *agg_exprs)
        .select(inline(infer_field_types(text)), *agg_funcs)
        .groupBy("field", "json_type")
        .agg(*agg_exprs)
        .withColumn("declared", col("field").isin(*POSITION_FIELDS))
    )


@job
def quarantine_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store valid messages as typed positions, quarantine the rest and list rejection reasons."""
    validated = validate_messages(read_messages_for_parsing(spark, data_dir))
    stored = save_by_outcome(
        validated, resolve_output_folder(spark, out_dir, "validated"), isnull("reason")
    )
    return stored.filter(col("outcome") == "rejected").select(
        "msg_partition", "msg_offset", "reason", length("value").alias("payload_bytes")
    )


@job
def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the topic's fields and JSON types to detect schema drift."""
    return profile_fields(read_messages_for_parsing(spark, data_dir))
