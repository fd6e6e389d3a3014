"""Hourly series packed as one row per day, with an array of 24 values.

Operations on contiguous hour ranges (lookbacks, lag matrices, model fits) shuffle and sort
24 times fewer rows in this layout, and can read a range with a single ``slice``.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_repeat,
    broadcast,
    coalesce,
    col,
    concat,
    lit,
    transform,
    when,
)

from metercast.functions import clock
from metercast.functions.numbers import is_finite, aggregate_per_slot
from metercast.operators import joins
from metercast.operators.arrow_output import arrow_schema
from metercast.operators.readings import floored, filter_on_the_hour, filter_usable
from metercast.session import materialize, spread

MEASURES = {"y": "consumption", "temp": "temp_outside"}

# Readings that a task pre-aggregates per batch. Each batch is deduplicated by property and hour.
READINGS_PER_FOLD = 200_000

_PIECE_COLUMNS = (
    "property_id bigint, day bigint, afternoon boolean, base_seq bigint"
    + "".join(f", {name} array<double>, {name}_seq array<bigint>" for name in MEASURES)
)


def with_day_and_slot(df: DataFrame, time: str) -> DataFrame:
    """Add ``day`` (days since the epoch) and ``slot`` (hour of day), derived from ``time``."""
    return df.withColumns(
        {"day": clock.to_epoch_day(time).cast("long"), "slot": F.hour(time)}
    )


def _last_per_slot(measure: str, slot: str, n_slots: int) -> Column:
    return aggregate_per_slot(
        f"max_by({measure}, if({slot} = {{slot}}, seq, null))", n_slots
    )


def _null_array(n_slots: int) -> Column:
    return array_repeat(lit(None).cast("double"), n_slots)


def actual_days(readings: DataFrame) -> DataFrame:
    """Pack hourly actuals into one ``y`` array per property and day."""
    return (
        with_day_and_slot(filter_usable(readings), "ds")
        .groupBy("property_id", "day")
        .agg(transform(_last_per_slot("consumption", "slot", 24), floored).alias("y"))
    )


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], n_rows: int
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables of at least ``n_rows``; the last may be smaller."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += len(batch)
        if n_buffered >= n_rows:
            yield pa.Table.from_batches(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield pa.Table.from_batches(buffer)


def _aggregate_half_days(table: pa.Table) -> list:
    """Aggregate readings by property and half day, returning the ``_PIECE_COLUMNS`` arrays."""
    table = table.sort_by(
        [(name, "ascending") for name in ("property_id", "hour", "seq")]
    )
    property_id, hour, seq = (
        table[name].to_numpy() for name in ("property_id", "hour", "seq")
    )
    half_day, slot = np.divmod(hour, 12)
    is_group_start = np.append(
        True, (property_id[1:] != property_id[:-1]) | (half_day[1:] != half_day[:-1])
    )
    group_starts = np.flatnonzero(is_group_start)
    group_id = is_group_start.cumsum() - 1
    # Clip to zero, since an offset from a negative base could overflow.
    base_seq = np.minimum.reduceat(seq, group_starts).clip(min=0)
    seq_offsets = pa.array(seq - base_seq[group_id])
    list_offsets = np.arange(len(group_starts) + 1, dtype=np.int32) * 12
    columns = [
        property_id[group_starts],
        half_day[group_starts] // 2,
        half_day[group_starts] % 2 == 1,
        base_seq,
    ]
    for name in MEASURES:
        valid_idx = np.flatnonzero(table[name].is_valid())
        latest_idx = np.full(list_offsets[-1], -1)
        np.maximum.at(latest_idx, group_id[valid_idx] * 12 + slot[valid_idx], valid_idx)
        take_idx = pa.array(latest_idx, mask=latest_idx < 0)
        for values in (table[name].combine_chunks(), seq_offsets):
            columns.append(
                pa.ListArray.from_arrays(list_offsets, values.take(take_idx))
            )
    return columns


def _partial_aggregates(hourly_readings: DataFrame) -> DataFrame:
    """Pre-aggregate each batch by half day, keeping the latest finite value per hour and measure.

    Each value's ``seq`` is stored as an offset from ``base_seq``, which compresses far better.
    """
    schema = arrow_schema(_PIECE_COLUMNS)
    n_rows = READINGS_PER_FOLD

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _coalesce_batches(batches, n_rows):
            yield pa.record_batch(_aggregate_half_days(table), schema=schema)

    has_seq = col("seq").isNotNull()
    return hourly_readings.select(
        col("property_id").cast("long"),
        clock.to_epoch_hour("ds").alias("hour"),
        coalesce("seq", lit(0)).cast("long").alias("seq"),
        *(
            when(has_seq & is_finite(source_col), col(source_col).cast("double")).alias(
                name
            )
            for name, source_col in MEASURES.items()
        ),
    ).mapInArrow(aggregate_partition, _PIECE_COLUMNS)


def _merge_partial_aggregates(partials: DataFrame) -> DataFrame:
    """Merge partial aggregates into daily rows, partitioned by property for downstream reuse.

    Half days are merged first; an aggregate twice as wide would be much slower per row.
    """

    def get_latest_values(name):
        return aggregate_per_slot(
            f"max_by({name}[{{slot}}], base_seq + {name}_seq[{{slot}}])", 12
        )

    def concat_half_days(name):
        halves = (
            when(col("afternoon") == is_afternoon, col(name))
            for is_afternoon in (False, True)
        )
        return concat(
            *(coalesce(F.first(half, True), _null_array(12)) for half in halves)
        )

    return (
        spread(partials, ["property_id"])
        .groupBy("property_id", "day", "afternoon")
        .agg(*(get_latest_values(name).alias(name) for name in MEASURES))
        .groupBy("property_id", "day")
        .agg(
            transform(concat_half_days("y"), floored).alias("y"),
            concat_half_days("temp").alias("temp"),
        )
    )


def pack_readings_by_day(
    readings: DataFrame, properties: DataFrame | None = None
) -> DataFrame:
    """Pack each hour's actual ``y`` and latest finite ``temp`` into daily arrays.

    If ``properties`` is given, only those are included. Readings are deduplicated map-side, so a
    single shuffle by property is enough.
    """
    hourly = filter_on_the_hour(readings)
    if properties is None:
        return _merge_partial_aggregates(_partial_aggregates(hourly))
    property_ids = materialize(properties.select("property_id"))
    if property_ids.count() <= joins.MAX_BROADCAST_ROWS:
        return _merge_partial_aggregates(
            _partial_aggregates(
                hourly.join(broadcast(property_ids), "property_id", "left_semi")
            )
        )
    # Pre-aggregate before the shuffle join to avoid skew from a hot property's raw readings.
    return _merge_partial_aggregates(
        _partial_aggregates(hourly).join(property_ids, "property_id", "left_semi")
    )


def concat_adjacent_days(
    column: str, keys: Sequence[str], first: int, last: int
) -> Column:
    """Return a window expression concatenating the arrays at day offsets ``first`` to ``last``.

    A missing day is padded with 24 nulls, so gaps never shift values.
    """
    day_window = Window.partitionBy(*keys).orderBy("day")
    return concat(
        *(
            coalesce(
                F.first(column, True).over(day_window.rangeBetween(offset, offset)),
                _null_array(24),
            )
            for offset in range(first, last + 1)
        )
    )


def slice_hours(values: str, slot: Column, length: int) -> Column:
    """Slice a :func:`concat_adjacent_days` array, starting ``slot`` hours into its first day."""
    return F.slice(values, slot + 1, length)


def non_null_hours(column: str) -> Column:
    """Return the epoch hours at which a daily array has a non-null value."""
    hours = transform(
        column, lambda value, i: when(value.isNotNull(), col("day") * 24 + i)
    )
    return array_compact(hours)
