"""Convert between trajectory rows and position messages, in both batch and streaming queries."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, timestamp_seconds, when

from roadbeat.functions.payloads import (
    as_float,
    as_text,
    encode_position,
    is_plain,
    get_plain_field,
    extract_plain_values,
    parse_position_object,
)
from roadbeat.functions.readings import has_departed
from roadbeat.functions.times import format_time
from roadbeat.operators.columns import with_column_evaluated_once, require_columns
from roadbeat.schemas import (
    COLUMN_TO_MESSAGE_FIELD,
    NUMBER_FIELDS,
    POSITION_FIELDS,
    RUN_SECONDS,
    TICK_SECONDS,
    TRAJECTORY_COLUMNS,
)


def rename_to_message_fields(trajectories: DataFrame) -> DataFrame:
    """Rename trajectory columns to message fields; raises ``ValueError`` if one is missing."""
    required = [name for name in TRAJECTORY_COLUMNS if name != "dn"]
    return require_columns(trajectories, *required).withColumnsRenamed(
        COLUMN_TO_MESSAGE_FIELD
    )


def drop_platoon_size(trajectories: DataFrame) -> DataFrame:
    """Drop ``dn``, the number of vehicles a row represents, which is not in the message schema."""
    return trajectories.drop("dn")


def to_positions(trajectories: DataFrame) -> DataFrame:
    """Project trajectory rows to the eight message fields, leaving ``time`` as a tick."""
    return drop_platoon_size(rename_to_message_fields(trajectories)).select(
        *POSITION_FIELDS
    )


def filter_on_network(rows: DataFrame) -> DataFrame:
    """Filter out vehicles that are still waiting at their origin."""
    return rows.filter(has_departed())


def filter_to_tick_grid(
    positions: DataFrame, step: int = TICK_SECONDS, duration: int = RUN_SECONDS
) -> DataFrame:
    """Keep the ticks 0, ``step``, 2 * ``step``, ... below ``duration``."""
    if step <= 0:
        raise ValueError(f"The step must be positive, got {step}.")
    tick = col("time")
    return positions.filter((tick >= 0) & (tick < duration) & (tick % step == 0))


def get_publishable_positions(
    trajectories: DataFrame, step: int = TICK_SECONDS, duration: int = RUN_SECONDS
) -> DataFrame:
    """Return the positions of a run that should be published to the topic."""
    return filter_to_tick_grid(
        filter_on_network(to_positions(trajectories)), step, duration
    )


def ticks_to_time_strings(positions: DataFrame, start: datetime) -> DataFrame:
    """Convert each tick, in seconds since ``start``, to a formatted time string."""
    timestamp = timestamp_seconds(col("time") + int(start.timestamp()))
    return positions.withColumn("time", format_time(timestamp))


def encode(positions: DataFrame, *extra_columns: str) -> DataFrame:
    """Serialize each position as a keyless message, passing ``extra_columns`` through."""
    return positions.select(encode_position().alias("value"), *extra_columns)


def with_payload(
    messages: DataFrame, fields: Sequence[str] = POSITION_FIELDS
) -> DataFrame:
    """Add ``payload``, the parsed struct, which is null unless ``value`` is a JSON object."""
    return with_column_evaluated_once(
        messages, "payload", parse_position_object(col("value"), fields)
    )


def flatten(parsed: DataFrame) -> DataFrame:
    """Flatten the ``payload`` struct into typed top-level columns."""
    names = parsed.schema["payload"].dataType.names
    return parsed.withColumns({name: _parse_field(name) for name in names}).drop(
        "payload"
    )


def _parse_field(name: str) -> Column:
    return (as_float if name in NUMBER_FIELDS else as_text)(col("payload")[name])


def decode(messages: DataFrame, fields: Sequence[str] = POSITION_FIELDS) -> DataFrame:
    """Add position fields to each message; all are null if the payload is not a JSON object.

    Payloads in the plain format are parsed with a regex; all others fall back to the JSON parser.
    """
    values = col("_values")
    is_plain_payload = is_plain(col("_values"))
    extracted = messages.withColumn("_values", extract_plain_values(col("value")))
    parsed = with_column_evaluated_once(
        extracted,
        "payload",
        when(~is_plain_payload, parse_position_object(col("value"), fields)),
    )
    return parsed.withColumns(
        {
            name: when(is_plain_payload, get_plain_field(values, name)).otherwise(
                _parse_field(name)
            )
            for name in fields
        }
    ).drop("_values", "payload")
