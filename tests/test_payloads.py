"""Test message payload decoding, validation and profiling. Malformed payloads are synthetic."""

import json
import random

from pyspark.sql.functions import col, isnotnull, to_json
from support import (
    NAN,
    append_rows,
    as_messages,
    assert_same_rows,
    create_df,
    timestamp_at,
    collect_rows,
)

from roadbeat.functions.payloads import (
    parse_json_variant,
    is_json,
    is_plain,
    decode_payload,
    extract_plain_values,
)
from roadbeat.operators.positions import decode, flatten, with_payload
from roadbeat.plans.feed.consuming import describe_messages
from roadbeat.plans.feed.validation import (
    validate_messages,
    profile_fields,
    quarantine_messages,
)
from roadbeat.plans.stages.ingest_stages import json_decode_dynamic
from roadbeat.schemas import NUMBER_FIELDS, POSITION_FIELDS

INVALID_JSON = [
    None,
    b"",
    b"  ",
    b"not json",
    b'{"name": "1", "link": "A"',
    b'{"name": "1"} and more',
    b'{"name": "1"}{"name": "2"}',
    b'{"name": "1"}, {"name": "2"}',
    b'{"name": "1"}, "more": 2',
    b'{"name": "1",}',
    b"{'name': '1'}",
    b'{"name": "\xff"}',
    b'{"name": "1", "speed": 01}',
    b'{"name": "1", "speed": Infinity}',
    b'{"name": "1", "extra": [-INF]}',
    b"Infinity",
    b'{"name": "1"},null] junk',
    b'{"name": "1"},{"_end": "0123456789abcdef"}] junk',
]
NON_OBJECT_JSON = {
    '[{"name": "1"}]': "array",
    '"text"': "string",
    " -1e3": "number",
    "NaN": "number",
}
NON_OBJECT_JSON |= {"true": "boolean", "null": "null"}

# Maps each JSON object to its expected decoded (name, link, speed).
JSON_OBJECTS = {
    '{"name": 7, "link": "A", "speed": 1.5, "extra": [1]}': ("7", "A", 1.5),
    '{"Name": "1", "link": "A"}': (None, "A", None),
    '{"speed": "fast", "name": "1", "link": "A"}': ("1", "A", None),
    '{"speed": "12.5", "name": "1"}': ("1", None, None),
    '{"speed": "NaN", "name": "1"}': ("1", None, None),
    '{"speed": true, "name": false}': ("false", None, None),
    '{"speed": {"value": 1}, "name": [1,2]}': ("[1,2]", None, None),
    '{"speed": {"a": 1, "a": 2}, "name": "1"}': ("1", None, None),
    '{"speed": NaN, "link": ""}': (None, "", NAN),
    '{"speed": 1, "speed": 2, "name": "a", "name": null}': (None, None, 2.0),
    '{"speed": 13.9, "name": "\\u8eca \\"x\\""}': ('車 "x"', None, 13.899999618530273),
    " {}\n": (None, None, None),
}


def generate_fuzzed_json(count):
    """Yield valid JSON and mutations of it, such as an inserted fragment or a deleted character."""
    rng = random.Random(0)
    scalars = [
        "1",
        "-2.5e3",
        "NaN",
        "true",
        "null",
        '"Infinity"',
        '"a\\"INF"',
        '"]"',
        '""',
    ]
    fragments = [
        "Infinity",
        "-INF",
        "+1",
        ",null]",
        "]",
        "}",
        ",",
        '"',
        "x",
        " ",
        "\\",
        "0",
        ".",
    ]

    def generate_value(depth):
        type_selector = rng.random() if depth else 1
        items = (
            [generate_value(depth - 1) for _ in range(rng.randrange(4))]
            if type_selector < 0.7
            else []
        )
        if type_selector < 0.5:
            keys = rng.choices(["name", "speed", "k"], k=len(items))
            return (
                "{"
                + ",".join(f'"{key}":{item}' for key, item in zip(keys, items))
                + "}"
            )
        return f"[{','.join(items)}]" if type_selector < 0.7 else rng.choice(scalars)

    for text in (generate_value(2) for _ in range(count)):
        pos = rng.choice([rng.randrange(len(text)), len(text)])
        yield from (text, text.replace("NaN", "Infinity"))
        yield from (
            text[:pos] + rng.choice(fragments) + text[pos:],
            text[:pos] + text[pos + 1 :],
        )


def reference_parse(text):
    """Return the parsed value in a single-element list, or an empty list if parsing fails."""
    try:
        return [json.loads(text, parse_constant={"NaN": NAN}.__getitem__)]
    except (ValueError, KeyError):
        return []


def test_decoders_match_reference_parser(spark):
    payloads = list(generate_fuzzed_json(1000))
    text_col = decode_payload(col("value"))
    decoded_df = with_payload(create_messages_df(spark, payloads))
    checks = (
        is_json(text_col),
        parse_json_variant(text_col).isNotNull(),
        isnotnull("payload"),
    )
    for payload, actual in zip(
        payloads, collect_in_offset_order(decoded_df, *checks), strict=True
    ):
        parsed = reference_parse(payload)
        assert actual == (
            bool(parsed),
            bool(parsed),
            [*map(type, parsed)] == [dict],
        ), payload


def create_messages_df(spark, payloads):
    return create_df(spark, "position_messages", as_messages(payloads))


def collect_in_offset_order(df, *columns):
    return collect_rows(df.orderBy("msg_offset").select(*columns))


def test_decode_keeps_schema_compatible_fields_and_one_row_per_message(spark):
    non_objects = [*INVALID_JSON, *NON_OBJECT_JSON]
    decoded_df = decode(create_messages_df(spark, [*JSON_OBJECTS, *non_objects]))
    expected = [*JSON_OBJECTS.values(), *[(None, None, None)] * len(non_objects)]
    assert_same_rows(
        decoded_df.select("msg_offset", "name", "link", "speed"),
        [(offset, *fields) for offset, fields in enumerate(expected)],
    )


def test_describe_messages_reports_json_type_or_invalid(spark):
    payloads = [*JSON_OBJECTS, *NON_OBJECT_JSON, *INVALID_JSON]
    result_df = describe_messages(create_messages_df(spark, payloads))
    assert collect_in_offset_order(
        result_df, "json_type", "field_count", "content", "total_messages"
    ) == [
        (*row, len(payloads))
        for row in [("object", len(json.loads(text)), text) for text in JSON_OBJECTS]
        + [(json_type, None, text) for text, json_type in NON_OBJECT_JSON.items()]
        + [("invalid", None, None)] * len(INVALID_JSON)
    ]


def test_dynamic_decode_infers_schema(spark, tmp_path):
    payloads = ['{"b": [1], "a": "x"}', "true", '{"a": 1} x', None]
    data_dir = append_rows(tmp_path, "position_messages", as_messages(payloads))
    assert collect_in_offset_order(json_decode_dynamic(spark, data_dir), "shape") == [
        ("OBJECT<a: STRING, b: ARRAY<BIGINT>>",),
        ("BOOLEAN",),
        (None,),
        (None,),
    ]


def test_field_profile_matches_reference_parser(spark):
    similar_objects = [
        '{"name": "1"}',
        '{"name": "2"}',
        '{"a: STRING, b": ""}',
        '{"a": "", "b": ""}',
    ]
    objects = [
        *similar_objects,
        *JSON_OBJECTS,
        *JSON_OBJECTS,
        '{"": null, " name": {"deep": 1}, "$x": "$"}',
    ]
    json_types = {
        str: "string",
        bool: "boolean",
        list: "array",
        dict: "object",
        type(None): "null",
    }
    occurrences = {}
    for offset, text in enumerate(objects):
        for field, value in json.loads(text).items():
            occurrences.setdefault(
                (field, json_types.get(type(value), "number")), []
            ).append(timestamp_at(offset))
    assert_same_rows(
        profile_fields(
            create_messages_df(spark, [*objects, *INVALID_JSON, *NON_OBJECT_JSON])
        ),
        [
            (
                field,
                json_type,
                len(times),
                min(times),
                max(times),
                field in ("name", "link", "speed"),
            )
            for (field, json_type), times in occurrences.items()
        ],
    )


def test_validation_reports_first_matching_rejection_reason(spark):
    valid_payload = {"name": "1", "time": "1/2/2024 0:00:00", "link": "A", "speed": NAN}
    overrides_by_reason = {
        None: None,
        "wrong_type": {"speed": "12.5", "name": None},
        "missing_field": {"link": "", "time": "never"},
        "bad_time": {"time": "31/02/2024 00:00:00"},
    }
    payloads = [
        json.dumps(valid_payload | (fields or {}))
        for fields in overrides_by_reason.values()
    ] + [None, "", "[]"]
    assert collect_in_offset_order(
        validate_messages(create_messages_df(spark, payloads)), "reason"
    ) == [(reason,) for reason in [*overrides_by_reason, "empty", "empty", "malformed"]]


def test_quarantine_splits_all_messages_into_accepted_and_rejected(spark, tmp_path):
    valid_payload = '{"name": "1", "time": "1/2/2024 0:00:00", "link": "A"}'
    data_dir = append_rows(
        tmp_path,
        "position_messages",
        as_messages([valid_payload, b"\xff", valid_payload]),
    )
    quarantine_messages(spark, data_dir, str(tmp_path / "out"))
    accepted_df, rejected_df = (
        spark.read.parquet(f"{tmp_path}/out/validated/outcome={outcome}")
        for outcome in ("accepted", "rejected")
    )
    assert collect_in_offset_order(accepted_df, "msg_offset", "event_time") == [
        (0, timestamp_at(3600)),
        (2, timestamp_at(3600)),
    ]
    assert collect_in_offset_order(rejected_df, "value", "reason") == [
        (b"\xff", "malformed")
    ]


def test_duplicate_keys_keep_last_value_at_any_depth(spark):
    payloads = [
        text
        for text in generate_fuzzed_json(600)
        if reference_parse(text) and "NaN" not in text
    ]
    payloads += [
        '{"a": 1, "\\u0061" : {"b": "}{:", "b": [{"c": 1, "c": 2}, "b:"]}, "": 1, "": 2}'
    ]
    json_col = to_json(parse_json_variant(decode_payload(col("value"))))
    for text, (actual,) in zip(
        payloads,
        collect_in_offset_order(create_messages_df(spark, payloads), json_col),
        strict=True,
    ):
        assert json.loads(actual) == json.loads(text), text


def test_objects_in_numeric_fields_do_not_affect_other_fields(spark):
    nested = '{"speed":{"a":1,"a":2}}'
    payloads = [
        f'{{"sp\\u0065ed" : [{nested}], "name": {nested}, "link": {json.dumps(nested)}}}'
    ]
    decoded_df = decode(create_messages_df(spark, payloads))
    assert collect_in_offset_order(decoded_df, "name", "link", "speed") == [
        (nested, nested, None)
    ]
    assert collect_in_offset_order(
        validate_messages(create_messages_df(spark, payloads)), "reason"
    ) == [("wrong_type",)]


def test_decode_does_not_modify_session_config(spark, tmp_path):
    session = spark.newSession()
    original_conf = session.conf.getAll
    payloads = ['{"speed": {"a": 1, "a": "x"}, "link": "A"}']
    data_dir = append_rows(tmp_path, "position_messages", as_messages(payloads))
    expected_schema = "OBJECT<link: STRING, speed: OBJECT<a: STRING>>"
    assert collect_in_offset_order(json_decode_dynamic(session, data_dir), "shape") == [
        (expected_schema,)
    ]
    messages_df = session.read.parquet(f"{data_dir}/position_messages.parquet")
    assert collect_in_offset_order(decode(messages_df), "link") == [("A",)]
    assert session.conf.getAll == original_conf


def test_plain_payloads_use_fast_path_and_match_full_parser(spark):
    rng = random.Random(0)
    strings = [
        '"a"',
        '""',
        "null",
        '"null"',
        '" 車🚗 "',
        '"$1"',
        '"INF"',
        '"{[,:}"',
        '"\x7f "',
    ]
    numbers = ["0", "-0", "-0.0", "null", "16777217", "1.00000005960464477539", "-13.9"]
    numbers += [repr(rng.uniform(1, 2000)) for _ in range(200)]
    edge_cases = [
        '"\\n"',
        '"\x01"',
        '"1"',
        "7",
        "01",
        "1.",
        "1e3",
        "NaN",
        "true",
        "[1]",
        "9" * 40,
        "",
    ]

    def generate_payload(fuzzed_field=None):
        values = {
            name: rng.choice(
                edge_cases
                if name == fuzzed_field
                else numbers if is_number else strings
            )
            for name in POSITION_FIELDS
            for is_number in [name in NUMBER_FIELDS]
        }
        whitespace = rng.choice(["", " ", "\r\n\t"])
        return (
            "{"
            + f",{whitespace}".join(
                f'"{key}":{whitespace}{value}' for key, value in values.items()
            )
            + "}"
        )

    plain_payloads = [generate_payload() for _ in range(500)]
    fuzzed_payloads = [generate_payload(name) for name in POSITION_FIELDS * 60]
    fuzzed_payloads += [
        plain_payloads[0] + suffix for suffix in ("\n", "x", "}", plain_payloads[0])
    ]
    fuzzed_payloads += [plain_payloads[0][:-1], "\x01".join("123456789"), *INVALID_JSON]
    messages_df = create_messages_df(spark, plain_payloads + fuzzed_payloads)
    assert all(
        matched
        for (matched,) in collect_in_offset_order(
            messages_df, is_plain(extract_plain_values(col("value")))
        )[:500]
    )
    expected = collect_in_offset_order(
        flatten(with_payload(messages_df)), *POSITION_FIELDS
    )
    assert list(
        map(repr, collect_in_offset_order(decode(messages_df), *POSITION_FIELDS))
    ) == list(map(repr, expected))
