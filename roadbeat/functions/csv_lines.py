"""Column expressions to split CSV lines into fields and strictly cast fields to numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

_COMMA_AND_FIELD = r',((?:"(?:[^"]++|"")*+"?)?[^,]*)'
_INTEGER = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, keeping empty ones so the size equals the field count."""
    raw_fields = regexp_extract_all(concat(lit(","), line), lit(_COMMA_AND_FIELD))
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(field: Column) -> Column:
    inner = regexp_replace(field, r'^"|"\z', "")
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def to_integer(field: Column, data_type: str) -> Column:
    """Cast a field to the given integer type, returning null for non-integers or on overflow."""
    return when(field.rlike(_INTEGER), field.try_cast(data_type))


def to_finite_double(field: Column) -> Column:
    """Cast a field to double, returning null unless it is a finite decimal number."""
    number = field.try_cast("double")
    return when(field.rlike(_DECIMAL) & (F.abs(number) < float("inf")), number)
