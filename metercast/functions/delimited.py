"""Parse delimited text in a string column into lines, fields and typed values."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_and,
    coalesce,
    concat,
    length,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    substring_index,
    transform,
    when,
)

from metercast.functions.numbers import ColumnOrName, as_column, finite

# Accepted value formats, as Java regular expressions.
DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIMESTAMP = DATE + r"[ T][0-9]{2}:[0-9]{2}:[0-9]{2}"
INTEGER = r"[+-]?[0-9]{1,18}"
DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
BOOLEAN = r"(?i:true|false)"
COUNT = r"[0-9]{1,18}(?:\.0)?"

# Strings that mark a missing measure in a readings file.
MISSING_VALUE_MARKERS = ("", "NA", "NaN")

# Candidate types for schema inference, most specific first. The fallback is string.
INFERRED_TYPES = ("bigint", "double", "boolean", "timestamp")

_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_BYTE_ORDER_MARK = "\ufeff"


def full_match(text: ColumnOrName, pattern: str) -> Column:
    """Check whether ``pattern`` matches the entire text."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def parse_as(text: Column, pattern: str, data_type: str) -> Column:
    """Cast ``text`` to ``data_type``; null if it doesn't match ``pattern`` or the cast fails."""
    return when(full_match(text, pattern), text.try_cast(data_type))


def parse_field(text: Column, kind: str) -> Column:
    """Parse a ``time``, ``count`` or ``measure`` readings field; null if missing or invalid."""
    if kind == "time":
        return parse_as(text, TIMESTAMP, "timestamp_ntz")
    if kind == "count":
        return when(
            full_match(text, COUNT), substring_index(text, ".", 1).try_cast("bigint")
        )
    return finite(parse_as(text, DECIMAL, "double"))


def is_valid_field(text: Column, value: Column, kind: str) -> Column:
    """Check whether :func:`parse_field` returned a ``value``, or a measure is marked as missing."""
    if kind == "measure":
        return value.isNotNull() | text.isin(*MISSING_VALUE_MARKERS)
    return value.isNotNull()


def infer_type(field: Column) -> Column:
    """Aggregate: the name of the most specific type compatible with every non-empty field."""
    type_bits = {name: 2**i for i, name in enumerate(INFERRED_TYPES)}
    type_mask = bit_and(
        when(field.isNull() | (field == ""), None)
        .when(full_match(field, INTEGER), type_bits["bigint"] | type_bits["double"])
        .when(full_match(field, f"{DECIMAL}|NaN"), type_bits["double"])
        .when(full_match(field, BOOLEAN), type_bits["boolean"])
        .when(parse_field(field, "time").isNotNull(), type_bits["timestamp"])
        .otherwise(0)
    )
    candidates = (
        when(type_mask.bitwiseAND(bit) > 0, name) for name, bit in type_bits.items()
    )
    return coalesce(*candidates, lit("string"))


def as_type(field: Column, type_name: str) -> Column:
    """Cast a field to the type returned by :func:`infer_type`; empty fields become null."""
    spark_type = "timestamp_ntz" if type_name == "timestamp" else type_name
    return nullif(field, lit("")).cast(spark_type)


def split_lines(text: ColumnOrName) -> Column:
    """Split file contents on LF or CRLF, stripping any leading byte-order mark."""
    return split(regexp_replace(text, rf"\A{_BYTE_ORDER_MARK}", ""), "\r?\n")


def split_fields(line: ColumnOrName, separator: str) -> Column:
    """Split a line into fields and unquote them.

    Double-quoted fields may contain the separator, and escape embedded quotes by doubling them.
    """
    if len(separator) != 1 or separator in '"\r\n':
        raise ValueError(f"{separator!r} can't separate fields")
    line = as_column(line)
    escaped_sep = re.escape(separator)
    fields = regexp_extract_all(
        concat(line, lit(separator)),
        lit(f"({_QUOTED}|[^{escaped_sep}]*+){escaped_sep}"),
        1,
    )
    return when(line.contains('"'), transform(fields, _unquote)).otherwise(
        split(line, escaped_sep)
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(full_match(field, _QUOTED), unquoted).otherwise(field)
