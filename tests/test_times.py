"""Parsing and formatting of day-first timestamp strings."""

from datetime import UTC, datetime

import pytest
from support import assert_same_rows, create_df

from roadbeat.functions.times import (
    format_time,
    pad_bound,
    parse_bound,
    parse_time,
    utc_date,
)

VALID_TIMESTAMPS = {
    "31/01/2024 23:59:55": "31/01/2024 23:59:55",
    "1/2/2024 7:3:5": "01/02/2024 07:03:05",
    "29/02/2024 00:00:00": "29/02/2024 00:00:00",
    "31/12/1969 23:59:59": "31/12/1969 23:59:59",
    "01/01/0987 00:00:00": "01/01/0987 00:00:00",
}
INVALID_TIMESTAMPS = [
    None,
    "",
    "31/02/2024 10:00:00",
    "29/02/2023 10:00:00",
    "01/13/2024 10:00:00",
    "01/02/2024 24:00:00",
    "01/02/2024 23:59:60",
    "01/02/2024",
    "01/02/24 10:00:00",
    "001/02/2024 10:00:00",
    "01/02/0000 10:00:00",
    "2024-02-01T10:00:00",
    " 01/02/2024 10:00:00",
    "01/02/2024 10:00:00\n",
    "٠١/٠٢/٢٠٢٤ 10:00:00",
]


def test_parses_only_valid_timestamps_and_formats_with_zero_padding(spark):
    input_df = create_df(
        spark,
        "time STRING",
        [(text,) for text in [*VALID_TIMESTAMPS, *INVALID_TIMESTAMPS]],
    )
    parsed_df = input_df.withColumn("at", parse_time("time"))
    expected = {
        text: datetime.strptime(padded, "%d/%m/%Y %H:%M:%S")
        for text, padded in VALID_TIMESTAMPS.items()
    }
    assert_same_rows(
        parsed_df.select("time", "at", utc_date("at"), format_time("at")),
        [(text, ts, ts.date(), VALID_TIMESTAMPS[text]) for text, ts in expected.items()]
        + [(text, None, None, None) for text in INVALID_TIMESTAMPS],
    )


def test_bounds_are_utc_and_may_be_unpadded():
    assert parse_bound("1/2/2024 7:3:5") == datetime(2024, 2, 1, 7, 3, 5, tzinfo=UTC)
    assert {text: pad_bound(text) for text in VALID_TIMESTAMPS} == VALID_TIMESTAMPS


@pytest.mark.parametrize("text", INVALID_TIMESTAMPS)
def test_invalid_bounds_raise_value_error(text):
    with pytest.raises(ValueError):
        parse_bound(text)
