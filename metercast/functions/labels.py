"""Select and identify metric series by their labels."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    lit,
    map_entries,
    size,
    sort_array,
    transform,
    try_element_at,
    xxhash64,
)

from metercast.functions.delimited import full_match


def label(name: str) -> Column:
    """Return a label's value, or an empty string if the label is missing."""
    return coalesce(try_element_at("labels", lit(name)), lit(""))


def label_matches(name: str, pattern: str) -> Column:
    """Check whether the regular expression matches the entire label value."""
    return full_match(label(name), f"(?s:{pattern})")


def sorted_labels() -> Column:
    """Return the labels as a (key, value) array sorted by key, since maps aren't comparable."""
    return sort_array(map_entries("labels"))


def series_id() -> dict[str, Column]:
    """Hash name and labels into a two-column, 128-bit key that is cheap to shuffle and sort."""
    return {
        "series_hi": xxhash64("metric_name", sorted_labels()),
        "series_lo": xxhash64(sorted_labels(), "metric_name", size("labels")),
    }


def series_text(entries: Column) -> Column:
    """Format :func:`sorted_labels` entries as comma-separated ``key=value`` pairs."""
    pairs = transform(entries, lambda entry: concat(entry.key, lit("="), entry.value))
    return array_join(pairs, ",")
