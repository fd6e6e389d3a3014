"""Parse and serialize JSON request and response payloads."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    forall,
    from_json,
    get,
    isnotnull,
    lit,
    map_from_entries,
    size,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from metercast.functions.clock import iso_seconds
from metercast.functions.delimited import DATE, parse_as
from metercast.functions.numbers import ColumnOrName, as_column, finite

# A date with an optional time at minute, second, millisecond or microsecond precision.
# Time zones are not accepted.
FROM_DATE = DATE + r"(?:[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{3}|\.[0-9]{6})?)?)?"

RESPONSE_SCHEMA = "ds map<string,string>, yhat map<string,double>"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_value(text: ColumnOrName) -> Column:
    """Parse ``text`` as exactly one JSON value, unquoting strings; null if it is invalid.

    ``from_json`` stops after the first value and ignores trailing content. To reject such input,
    the text is parsed as the first element of an array that must end with the text's own hash.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(lit("["), text, lit(","), sentinel, lit("]"))
    parsed = array(from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS))
    valid = F.filter(
        parsed, lambda items: (size(items) == 2) & (get(items, 1) == sentinel)
    )
    return get(get(valid, 0), 0)


def get_json_field(text: ColumnOrName, name: str, data_type: str) -> Column:
    """Extract a top-level field of a JSON object; null on malformed JSON or a schema mismatch."""
    field = from_json(text, f"{name} {data_type}", _STRICT_JSON_OPTIONS)[name]
    return when(parse_json_value(text).isNotNull(), field)


def from_date(payload: ColumnOrName) -> Column:
    """Extract the start time from a forecast request, a JSON object that may be double-encoded."""
    text = transform(
        array(parse_json_value(payload)),
        lambda body: get_json_field(body, "from_date", "string"),
    )
    return transform(text, lambda date: parse_as(date, FROM_DATE, "timestamp_ntz"))[0]


def instances(payload: ColumnOrName) -> Column:
    """Extract a scoring request's feature vectors; null unless a non-empty list of lists."""
    parsed = array(get_json_field(payload, "instances", "array<array<double>>"))
    valid = F.filter(parsed, lambda rows: (size(rows) > 0) & forall(rows, isnotnull))
    return get(valid, 0)


def reply(points: ColumnOrName) -> Column:
    """Serialize an array of (ds, yhat) as ``{"ds": {"0": ...}, "yhat": {"0": ...}}``."""

    def to_index_map(value_fn):
        entries = transform(
            points, lambda point, i: struct(i.cast("string"), value_fn(point))
        )
        return map_from_entries(entries)

    return to_json(
        struct(
            to_index_map(lambda point: iso_seconds(point["ds"])).alias("ds"),
            to_index_map(lambda point: finite(point["yhat"])).alias("yhat"),
        )
    )


def run_descriptor(
    run_id: ColumnOrName = "run_id",
    model_version: ColumnOrName = "model_version",
    model_uri: ColumnOrName = "model_uri",
) -> Column:
    """Build the deployment JSON that links a model version to the run that produced it."""
    return to_json(
        struct(
            as_column(run_id).cast("string").alias("run_id"),
            as_column(model_version).cast("string").alias("model_version"),
            as_column(model_uri).alias("model_uri"),
        )
    )
