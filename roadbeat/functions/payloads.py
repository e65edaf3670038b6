"""Encoding and strict decoding of the JSON payloads on the position topic.

A payload is valid if it is exactly one UTF-8 JSON value, where an unquoted NaN counts as a number.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_position,
    arrays_overlap,
    btrim,
    coalesce,
    concat,
    concat_ws,
    element_at,
    from_json,
    get,
    is_variant_null,
    json_object_keys,
    left,
    lit,
    map_entries,
    map_keys,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    schema_of_variant,
    size,
    split,
    struct,
    substr,
    to_json,
    transform,
    try_parse_json,
    try_validate_utf8,
    try_variant_get,
    when,
)

from roadbeat.functions.readings import finite_or_null
from roadbeat.schemas import NUMBER_FIELDS, POSITION_FIELDS, TEXT_FIELDS

_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+)"'
_STRING_PLACEHOLDER = "$"

# Sentinel used to wrap a payload for parsing. It is random, so a payload cannot spoof it.
_END_FIELD = "_end"
_END_MARK = f"_{uuid.uuid4().hex[:16]}"
# Inserted after a key to move its value under a sentinel key that the parser ignores.
_NESTED_VALUE_PREFIX = f'true,"{_END_MARK}":'

# Fast-path values that need no JSON parser: strings without escapes, decimals without an exponent.
# A string is captured with its opening quote to distinguish an empty string from null.
_PLAIN_TEXT = r'(?:("[^"\\\x00-\x1f]*+)"|null)'
_PLAIN_NUMBER = r"(?:(-?(?:0|[1-9][0-9]{0,14}+)(?:\.[0-9]{1,20}+)?)|null)"
_WHITESPACE = r"[ \t\r\n]*+"


def encode_position() -> Column:
    """Serialize a row's eight position fields as a UTF-8 JSON object, including nulls."""
    fields = struct(
        *TEXT_FIELDS, *(finite_or_null(name).alias(name) for name in NUMBER_FIELDS)
    )
    return to_json(fields, {"ignoreNullFields": "false"}).cast("binary")


def decode_payload(payload: Column) -> Column:
    """Decode the payload to a string, returning null if it is not valid UTF-8."""
    return try_validate_utf8(payload.cast("string"))


def _parse_json_strict(text: Column, data_type: str) -> Column:
    """Parse JSON into a one-element array, or null unless it is exactly one ``data_type`` value.

    ``from_json`` ignores trailing content after the first value. To detect it, the text is parsed
    in an array followed by a sentinel, which is the second element only if all text was consumed.
    """
    prefix = f'{{"{_END_MARK}":['
    suffix = f',{{"{_END_FIELD}":"{_END_MARK}"}}]}}'
    parsed = from_json(
        when(~_has_infinity_literal(text), concat(lit(prefix), text, lit(suffix))),
        f"STRUCT<{_END_MARK}: ARRAY<{data_type}>, faulty: STRING>",
        {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "faulty"},
    )

    def is_fully_parsed(row: Column) -> Column:
        second = get(row[_END_MARK], 1)
        sentinel = second if data_type == "STRING" else second[_END_FIELD]
        # The parser continues after an error inside a field and only flags the record as corrupt.
        return (
            (size(row[_END_MARK]) == 2)
            & sentinel.contains(_END_MARK)
            & row["faulty"].isNull()
        )

    return F.slice(get(F.filter(array(parsed), is_fully_parsed), 0)[_END_MARK], 1, 1)


def _has_infinity_literal(text: Column) -> Column:
    """Check for an unquoted Infinity or INF, which the parser would accept along with NaN."""
    has_substring = text.contains("Infinity") | text.contains("INF")
    return has_substring & regexp_replace(text, _STRING_LITERAL, "").contains("I")


def _build_key_pattern(key: str) -> str:
    """Build a regex for a JSON key in which any character may be Unicode-escaped."""
    return "".join(rf"(?:{char}|\\u(?i:{ord(char):04x}))" for char in key)


def _replace_nested_number_values(text: Column) -> Column:
    """Move objects and arrays out of numeric fields, leaving the equally non-numeric ``true``.

    Variant parsing rejects objects with duplicate keys unless they are allowed session-wide.
    """
    keys = "|".join(map(_build_key_pattern, NUMBER_FIELDS))
    replaced = regexp_replace(
        text, rf'"(?:{keys})"\s*:(?=\s*[{{\[])', f"$0{_NESTED_VALUE_PREFIX}"
    )
    return when(substr(text.cast("binary"), lit(2)).contains(b"{"), replaced).otherwise(
        text
    )


def parse_position_object(
    payload: Column, fields: Sequence[str] = POSITION_FIELDS
) -> Column:
    """Parse the payload into a struct of position fields, or null if it is not a JSON object.

    Numeric fields remain variants, so that a quoted ``"NaN"`` or ``"12.5"`` can be distinguished
    from a number. Read them with :func:`as_float`, and the others with :func:`as_text`.
    """
    names = (*fields, _END_FIELD)
    field_ddl = (
        f"{name}: {'VARIANT' if name in NUMBER_FIELDS else 'STRING'}" for name in names
    )
    # Bind the text to a lambda argument so it is evaluated once, however often it is referenced.
    texts = transform(array(decode_payload(payload)), _replace_nested_number_values)
    parsed = transform(
        texts, lambda text: _parse_json_strict(text, f"STRUCT<{', '.join(field_ddl)}>")
    )[0]
    return get(transform(parsed, lambda row: row.dropFields(_END_FIELD)), 0)


def as_text(field: Column) -> Column:
    """Return a string field's value, or its JSON text if the value is not a string."""
    return replace(field, lit(_NESTED_VALUE_PREFIX))


def as_float(field: Column) -> Column:
    """Cast a variant to a 32-bit float, returning null unless it holds a JSON number."""
    castable_non_number = schema_of_variant(field).isin("STRING", "BOOLEAN")
    return when(~castable_non_number, try_variant_get(field, "$", "float"))


def extract_plain_values(payload: Column) -> Column:
    """Extract the values of a payload with exactly the position fields, in order, as plain literals.

    This fast path validates and splits the payload with one regex, at a fraction of the cost of
    :func:`parse_position_object`. Check the result with :func:`is_plain` and read it with
    :func:`get_plain_field`.
    """
    members = f",{_WHITESPACE}".join(
        f'"{name}":{_WHITESPACE}{_PLAIN_NUMBER if name in NUMBER_FIELDS else _PLAIN_TEXT}'
        for name in POSITION_FIELDS
    )
    # The last group captures the closing brace, so it is non-empty only on a full match.
    pattern = rf"(?s)\A(?:\{{{members}(\}}{_WHITESPACE}\z)|.*)"
    replacement = "\x01".join(f"${i + 1}" for i in range(len(POSITION_FIELDS) + 1))
    return split(regexp_replace(decode_payload(payload), pattern, replacement), "\x01")


def is_plain(values: Column) -> Column:
    """Check whether :func:`extract_plain_values` matched the payload."""
    return coalesce(values[len(POSITION_FIELDS)] != "", lit(False))


def get_plain_field(values: Column, name: str) -> Column:
    """Return a fast-path field, with the same result as :func:`as_text` or :func:`as_float`."""
    value = values[POSITION_FIELDS.index(name)]
    if name not in NUMBER_FIELDS:
        return when(value != "", substr(value, lit(2)))
    # Adding zero normalizes -0.0 to 0.0, because decimals have no negative zero.
    return when(value != "", value.cast("float") + lit(0).cast("float"))


def has_value(field: Column) -> Column:
    """Check whether a variant is neither SQL null nor JSON null."""
    return field.isNotNull() & ~is_variant_null(field)


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one JSON value of any type."""
    return _parse_json_strict(text, "STRING").isNotNull()


def parse_json_variant(text: Column) -> Column:
    """Parse text as a variant, returning null unless it is exactly one JSON value.

    Duplicate keys keep their last value.
    """
    attempts = (
        from_json(source, "VARIANT") for source in (text, _deduplicate_json_keys(text))
    )
    return when(is_json(text), coalesce(*attempts))


def _deduplicate_json_keys(text: Column) -> Column:
    """Deduplicate object keys at every depth of valid JSON text, keeping the last occurrence.

    The text is tokenized at braces and keys and scanned in reverse, with one stack frame per open
    object. A frame holds the ``keys`` seen so far, the members ``kept``, and the pending ``value``
    whose key is read next.
    """
    tokens = regexp_extract_all(
        text, lit(rf'{_STRING_LITERAL}\s*+:?|[{{}}]|[^"{{}}]++'), 0
    )

    def make_frame(keys: Column, members: Column, value: Column) -> Column:
        return array(
            struct(keys.alias("keys"), members.alias("kept"), value.alias("value"))
        )

    def prepend_to_value(stack: Column, fragment: Column) -> Column:
        top = make_frame(
            stack[0]["keys"], stack[0]["kept"], concat(fragment, stack[0]["value"])
        )
        return concat(top, F.slice(stack, 2, size(stack)))

    def process_token(stack: Column, token: Column) -> Column:
        top = stack[0]
        rest = F.slice(stack, 2, size(stack))
        key = json_object_keys(concat(lit("{"), token, lit("0}")))
        member = when(~arrays_overlap(top["keys"], key), concat(token, top["value"]))
        new_top = make_frame(
            concat(top["keys"], key), concat_ws("", member, top["kept"]), lit("")
        )
        return (
            when(token == "}", concat(empty_frame, stack))
            .when(
                token == "{",
                prepend_to_value(rest, concat(token, top["kept"], lit("}"))),
            )
            .when(token.startswith('"') & token.endswith(":"), concat(new_top, rest))
            .otherwise(prepend_to_value(stack, token))
        )

    empty_frame = make_frame(array().cast("ARRAY<STRING>"), lit(""), lit(""))
    return aggregate(reverse(tokens), empty_frame, process_token)[0]["value"]


def get_object_keys(text: Column) -> Column:
    """Return the distinct top-level keys, or null if the text is not a JSON object."""
    return array_distinct(
        map_keys(get(_parse_json_strict(text, "MAP<STRING, STRING>"), 0))
    )


def json_type(text: Column) -> Column:
    """Infer the type of valid JSON text from its first non-whitespace character."""
    return _infer_type_from_first_char(left(btrim(text, lit(" \t\r\n")), lit(1)), '"')


def get_schema_signature(text: Column) -> Column:
    """Return a schema signature that JSON texts share only if their keys and types match.

    This is much faster than :func:`infer_field_types`, but returns null for an unquoted NaN.
    """
    # The trailing sentinel key shows whether the parser consumed the entire text.
    wrapped = concat(lit('{"text":'), text, lit(f',"{_END_MARK}":null}}'))
    return schema_of_variant(try_parse_json(wrapped))


def infer_field_types(text: Column) -> Column:
    """Return the ``field`` and ``json_type`` of each top-level key, or null for a non-object.

    Duplicate keys use their last value.
    """
    # The parser unquotes strings, so prefix each with a marker to distinguish "1" from 1.
    marked = regexp_replace(text, _STRING_LITERAL, rf'"\{_STRING_PLACEHOLDER}$1"')
    entries = map_entries(get(_parse_json_strict(marked, "MAP<STRING, STRING>"), 0))
    return get(transform(array(entries), _get_last_type_per_key), 0)


def _get_last_type_per_key(entries: Column) -> Column:
    reversed_entries = reverse(entries)
    keys = reversed_entries["key"]

    def describe_field(key: Column) -> Column:
        value = element_at(reversed_entries, array_position(keys, key).cast("int"))[
            "value"
        ]
        first_char = left(coalesce(value, lit("null")), lit(1))
        return struct(
            substr(key, lit(2)).alias("field"),
            _infer_type_from_first_char(first_char, _STRING_PLACEHOLDER).alias(
                "json_type"
            ),
        )

    return transform(array_distinct(keys), describe_field)


def _infer_type_from_first_char(first_char: Column, string_prefix: str) -> Column:
    return (
        when(first_char == string_prefix, "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .when(first_char == "n", "null")
        .otherwise("number")
    )
