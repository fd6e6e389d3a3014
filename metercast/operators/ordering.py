"""Order-dependent operations that tolerate key skew.

A window partitioned by key sorts all of a key's rows in one task. That is fine when a key has at
most one row per hour, because the time range then bounds the partition size. These operators are
for data without such a bound. Keys must not be null.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from metercast.functions.numbers import ColumnOrName
from metercast.operators.joins import broadcast_if_small
from metercast.session import materialize

# ``monotonically_increasing_id`` stores the row index within a partition in its lower 33 bits.
_ROW_IN_PARTITION_MASK = 2**33 - 1


def _assign_range_slices(
    df: DataFrame, order: Sequence[ColumnOrName], n_slices: int | None = None
) -> DataFrame:
    """Range-partition by ``order`` to spread hot keys, and add the partition ID as ``_slice``.

    Spark resamples the range bounds in every job, so the result is checkpointed to keep them fixed.
    """
    ranges = (
        df.repartitionByRange(n_slices, *order)
        if n_slices
        else df.repartitionByRange(*order)
    )
    return materialize(ranges.withColumn("_slice", spark_partition_id()))


def running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    sums: Mapping[str, Column],
    n_partitions: int | None = None,
) -> DataFrame:
    """Add a per-key running sum and a per-key ``<name>_total`` for each entry in ``sums``.

    Slices are summed independently and only their subtotals are combined. ``n_partitions``
    overrides the session's partition count.
    """
    sliced = _assign_range_slices(df, [*keys, *order], n_partitions)
    per_key = Window.partitionBy(*keys)
    preceding = per_key.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        sliced.groupBy("_slice", *keys)
        .agg(*(F.sum(value).alias(name) for name, value in sums.items()))
        .select(
            "_slice",
            *keys,
            *(
                coalesce(F.sum(n).over(preceding), lit(0)).alias(f"_{n}_offset")
                for n in sums
            ),
            *(F.sum(name).over(per_key).alias(f"{name}_total") for name in sums),
        )
    )
    running = (
        Window.partitionBy("_slice", *keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    if n_partitions:
        sliced = sliced.repartition(n_partitions, "_slice", *keys)
    return sliced.join(offsets, ["_slice", *keys]).select(
        *df.columns,
        *(
            (col(f"_{n}_offset") + F.sum(v).over(running)).alias(n)
            for n, v in sums.items()
        ),
        *(f"{name}_total" for name in sums),
    )


def _number_within_slices(
    df: DataFrame, order: Sequence[ColumnOrName], in_ranges: bool = False
) -> DataFrame:
    """Like :func:`_assign_range_slices`, but also add ``_row``, the 0-based index in the slice."""
    row = monotonically_increasing_id().bitwiseAND(_ROW_IN_PARTITION_MASK)
    ordered = (df if in_ranges else df.repartitionByRange(*order)).sortWithinPartitions(
        *order
    )
    return materialize(
        ordered.withColumns({"_slice": spark_partition_id(), "_row": row})
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    name: str,
    in_ranges: bool = False,
) -> DataFrame:
    """Add a 1-based row number within each key, and the key's row count as ``<name>_total``.

    Set ``in_ranges`` to skip the shuffle if ``df`` is already range-partitioned by keys and order.
    """
    numbered = _number_within_slices(df, [*keys, *order], in_ranges)
    per_key = Window.partitionBy(*keys)
    offsets = broadcast_if_small(
        numbered.groupBy("_slice", *keys)
        .agg(count("*").alias("size"), F.max("_row").alias("last_row"))
        .select(
            "_slice",
            *keys,
            (F.sum("size").over(per_key.orderBy("_slice")) - col("last_row")).alias(
                "_offset"
            ),
            F.sum("size").over(per_key).alias(f"{name}_total"),
        )
    )
    return numbered.join(offsets, ["_slice", *keys]).select(
        *df.columns, (col("_offset") + col("_row")).alias(name), f"{name}_total"
    )


def number_all(df: DataFrame, order: Sequence[ColumnOrName], name: str) -> DataFrame:
    """Add a global 1-based row number. Collects one count per slice to the driver."""
    numbered = _number_within_slices(df, order)
    sizes = dict(numbered.groupBy("_slice").count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
    )
    offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        col("_slice")
    ]
    return numbered.select(*df.columns, (offset + col("_row")).alias(name))


def forward_fill(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], column: str, name: str
) -> DataFrame:
    """Add the last non-null value of ``column`` from the preceding rows with the same key."""
    sliced = _assign_range_slices(df, [*keys, *order])

    def previous_non_null(value, window):
        return last(value, True).over(window.rowsBetween(Window.unboundedPreceding, -1))

    sort_key = when(col(column).isNotNull(), struct(*order))
    carry_over = (
        sliced.groupBy("_slice", *keys)
        .agg(max_by(column, sort_key).alias("_last"))
        .withColumn(
            "_last",
            previous_non_null("_last", Window.partitionBy(*keys).orderBy("_slice")),
        )
    )
    slice_fill = previous_non_null(
        column, Window.partitionBy("_slice", *keys).orderBy(*order)
    )
    return sliced.join(carry_over, ["_slice", *keys]).select(
        *df.columns, coalesce(slice_fill, "_last").alias(name)
    )


def head(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], n: int, name: str
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1.

    For ``n`` up to 1000, Spark applies the limit in each task before the shuffle, avoiding skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(name, row_number).where(col(name) <= n)


def last_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], n: int
) -> DataFrame:
    """Return the last ``n`` rows per key; ``from_end`` is 1 for the final row."""
    return head(df, keys, [desc(column) for column in order], n, "from_end")
