"""Day-first timestamp parsing and formatting, and UTC calendar arithmetic.

All functions are independent of the session time zone.
"""

import re
from datetime import UTC, datetime
from functools import reduce
from itertools import product
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    dayofmonth,
    floor,
    format_string,
    isnotnull,
    lit,
    pmod,
    regexp_like,
    struct,
    timestamp_seconds,
    to_csv,
    try_to_timestamp,
    unix_seconds,
    when,
)

MINUTE = 60
HOUR = 3600
DAY = 86400

# Accepted format: day/month/year hour:minute:second, zero-padding optional except in the year.
_TIME_PATTERN = (
    r"[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}"
)


def parse_time(text: Column | str) -> Column:
    """Parse a day-first string as a UTC timestamp, returning null if it is invalid."""
    return when(
        regexp_like(text, lit(rf"^{_TIME_PATTERN}\z")),
        try_to_timestamp(concat(text, lit("Z")), lit("d/M/yyyy H:m:sX")),
    )


def format_time(timestamp: Column | str) -> Column:
    """Format a timestamp as a zero-padded ``dd/MM/yyyy HH:mm:ss`` string in UTC."""
    # Unlike date_format, to_csv takes its time zone as an option.
    options = {"timestampFormat": "dd/MM/yyyy HH:mm:ss", "timeZone": "UTC"}
    return when(isnotnull(timestamp), to_csv(struct(timestamp), options))


def parse_bound(text: str) -> datetime:
    """Parse a caller-supplied timestamp string, raising ``ValueError`` if it is invalid."""
    if not isinstance(text, str) or not re.fullmatch(_TIME_PATTERN, text):
        raise ValueError(f"Expected day/month/year hour:minute:second, got {text!r}.")
    day, month, year, *time_parts = map(int, re.split("[/ :]", text))
    try:
        return datetime(year, month, day, *time_parts, tzinfo=UTC)
    except ValueError as error:
        raise ValueError(f"{text!r} names no real moment: {error}.") from None


def pad_bound(text: str) -> str:
    """Normalize a caller-supplied timestamp string to its zero-padded form."""
    timestamp = parse_bound(text)
    return f"{timestamp:%d/%m}/{timestamp.year:04} {timestamp:%H:%M:%S}"


def date_overlaps_text_range(
    date: Column | str, lower_bound: str, upper_bound: str
) -> Column:
    """Check whether a date's valid timestamp strings overlap an inclusive lexicographic range.

    A date has up to four padding variants, and its time strings sort from 00:00:00 to 9:9:9.
    """
    parts = dayofmonth(date), F.month(date), F.year(date)
    patterns = (
        f"{day_fmt}/{month_fmt}/%04d "
        for day_fmt, month_fmt in product(("%d", "%02d"), repeat=2)
    )

    def overlaps_range(date_prefix: Column) -> Column:
        min_text, max_text = (
            concat(date_prefix, lit(time)) for time in ("00:00:00", "9:9:9")
        )
        return (min_text <= upper_bound) & (max_text >= lower_bound)

    return reduce(
        or_, (overlaps_range(format_string(pattern, *parts)) for pattern in patterns)
    )


def floor_to(value: Column, step: Column | int) -> Column:
    """Round an integer down to a multiple of ``step``, towards negative infinity."""
    return value - pmod(value, step)


def period_start(timestamp: Column | str, seconds: int) -> Column:
    """Truncate a timestamp to the start of its epoch-aligned window of length ``seconds``."""
    return timestamp_seconds(floor_to(unix_seconds(timestamp), seconds))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return floor(pmod(unix_seconds(timestamp), DAY) / HOUR).cast("int")
