"""Numeric column helpers for missing values, floors and thresholds."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    expr,
    lit,
    max_by,
    pmod,
    when,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def is_finite(value: ColumnOrName) -> Column:
    """Return false for NaN and infinities, and null for null. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def finite(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), as_column(value))


def last_finite(value: ColumnOrName, order: ColumnOrName = "seq") -> Column:
    """Aggregate: the last finite value when sorted by ``order``."""
    return max_by(value, when(is_finite(value), as_column(order)))


def floor_non_positive(value: ColumnOrName, floor: Column | float) -> Column:
    """Replace values <= 0 with ``floor``. Unlike a clamp, this keeps small positives and nulls."""
    value = as_column(value)
    return when(value <= 0, floor).otherwise(value)


def floor_div(value: ColumnOrName, divisor: int) -> Column:
    """Divide in exact integer arithmetic, rounding toward negative infinity."""
    return call_function(
        "div", as_column(value) - pmod(value, lit(divisor)), lit(divisor)
    )


def ceil_div(value: ColumnOrName, divisor: int) -> Column:
    """Divide in exact integer arithmetic, rounding toward positive infinity."""
    return floor_div(as_column(value) + (divisor - 1), divisor)


def bit_mask(position: Column) -> Column:
    """Return a mask with only this bit set, for aggregating a day's hours with ``bit_or``."""
    return call_function("shiftleft", lit(1), position.cast("int"))


def total(terms: Iterable[Column]) -> Column:
    """Sum a fixed list of columns row-wise."""
    return reduce(add, terms)


def array_sum(values: ColumnOrName, data_type: str = "double") -> Column:
    """Sum the elements of an array."""
    return aggregate(values, lit(0).cast(data_type), lambda acc, x: acc + x)


def aggregate_per_slot(template: str, n_slots: int = 24) -> Column:
    """Build an array with one SQL aggregate per slot, such as each hour of a day.

    ``template`` refers to the slot index with the ``{slot}`` placeholder.
    """
    return expr(
        f"array({', '.join(template.format(slot=slot) for slot in range(n_slots))})"
    )


def threshold_band(
    value: ColumnOrName, default: str, bands: Sequence[tuple[float, str]]
) -> Column:
    """Return the name of the highest band whose threshold the value reaches, else ``default``.

    ``bands`` must be sorted by ascending threshold.
    """
    value = as_column(value)
    band = when(value.isNotNull(), default)
    for threshold, name in bands:
        band = when(value >= threshold, name).otherwise(band)
    return band
