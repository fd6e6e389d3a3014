"""Regular hourly grids and gap imputation.

Inputs have one row per key and hour, so each window partition is bounded by its key's time span.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    explode,
    lead,
    least,
    lit,
    sequence,
    when,
)

from metercast.functions import clock
from metercast.functions.numbers import floor_div
from metercast.session import spread

# The longest gap that is imputed by default, in hours.
MAX_GAP = 30

_STEPS_PER_CHUNK = 4096


def add_missing_steps(
    df: DataFrame, keys: Sequence[str], index_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Insert a row with null ``value_cols`` for each integer missing from a key's ``index_col``.

    Missing rows are generated in chunks, so even very long gaps do not build large arrays. If an
    index is duplicated, a row with values takes precedence over an all-null row.
    """
    next_index = lead(index_col).over(
        Window.partitionBy(*keys).orderBy(index_col, *value_cols)
    )
    chunk_end = least(col("_chunk") + (_STEPS_PER_CHUNK - 1), "_last")
    is_original = col("_step") == col(index_col)
    return (
        df.withColumn("_last", coalesce(next_index - 1, index_col))
        .where(col("_last") >= col(index_col))
        .withColumn(
            "_chunk", explode(sequence(index_col, "_last", lit(_STEPS_PER_CHUNK)))
        )
        .withColumn("_step", explode(sequence("_chunk", chunk_end)))
        .select(
            *keys,
            col("_step").alias(index_col),
            *(when(is_original, col(name)).alias(name) for name in value_cols),
        )
    )


def regular_grid(
    hourly: DataFrame, keys: Sequence[str] = ("property_id",), spread_out: bool = False
) -> DataFrame:
    """Return one row per hour from each key's first ``ds`` to its last, with nulls in added rows.

    Set ``spread_out`` to distribute keys over all partitions when more work follows in the stage.
    """
    value_cols = [column for column in hourly.columns if column not in (*keys, "ds")]
    indexed = hourly.withColumn("hour", clock.to_epoch_hour("ds"))
    if spread_out:
        indexed = spread(indexed, keys)
    return add_missing_steps(indexed, keys, "hour", value_cols).select(
        *keys, clock.from_epoch_hour(col("hour")).alias("ds"), *value_cols
    )


def _assign_overlapping_blocks(hourly: DataFrame, overlap: int) -> DataFrame:
    """Assign each row to its ``_block`` and replicate it to any others within ``overlap`` hours."""
    block_bounds = (
        floor_div(col("_hour") + offset, _STEPS_PER_CHUNK)
        for offset in (-overlap, overlap)
    )
    indexed = hourly.withColumn("_hour", clock.to_epoch_hour("ds"))
    return indexed.withColumn("_block", explode(sequence(*block_bounds))).drop("_hour")


def regular_grid_in_blocks(
    hourly: DataFrame,
    keys: Sequence[str] = ("property_id",),
    overlap: int | None = None,
) -> DataFrame:
    """Build a :func:`regular_grid` in time blocks, so very long gaps are generated in parallel.

    A null row is added on each side of every block boundary. Finding the boundaries takes an extra
    scan of the timestamps.

    If ``overlap`` is set, the output keeps ``_block`` and each block includes that many hours from
    its neighbours, so :func:`impute` can process the blocks without another shuffle.
    """
    block = floor_div(clock.to_epoch_hour("ds"), _STEPS_PER_CHUNK)
    block_ranges = hourly.groupBy(*keys).agg(
        F.min(block).alias("first"), F.max(block).alias("last")
    )
    boundaries = block_ranges.where("first < last").selectExpr(
        *keys, "explode(sequence(first + 1, last)) cut"
    )
    boundary_times = [
        clock.from_epoch_hour(col("cut") * _STEPS_PER_CHUNK - offset)
        for offset in (0, 1)
    ]
    boundary_rows = boundaries.select(
        *keys, explode(array(*boundary_times)).alias("ds")
    )
    padded = hourly.unionByName(boundary_rows, allowMissingColumns=True)
    if overlap is None:
        return regular_grid(padded.withColumn("_block", block), [*keys, "_block"]).drop(
            "_block"
        )
    return regular_grid(
        _assign_overlapping_blocks(padded, overlap), [*keys, "_block"], spread_out=True
    )


def fill_with_mean(
    grid: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Replace nulls with the per-key mean, and flag the imputed rows in ``<column>_filled``."""
    fill_exprs = {}
    for name in columns:
        mean = avg(name).over(Window.partitionBy(*keys))
        fill_exprs[name] = coalesce(name, mean)
        fill_exprs[f"{name}_filled"] = col(name).isNull() & mean.isNotNull()
    return grid.withColumns(fill_exprs)


def impute(
    grid: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = ("property_id",),
    max_linear: int = 10,
    max_rolling: int = MAX_GAP,
    in_blocks: bool = False,
) -> DataFrame:
    """Impute the interior gaps of a regular grid, recording the method in ``<column>_source``.

    Gaps of up to ``max_linear`` hours are linearly interpolated. Gaps of up to ``max_rolling``
    hours use a rolling mean over ``max_rolling // 2`` hours on each side. Longer gaps stay null.

    Values further away than the longest fillable gap cannot affect the result, so each series is
    processed in blocks that overlap by that length. If ``in_blocks`` is set, the grid must come
    from :func:`regular_grid_in_blocks` with at least that ``overlap``, and is not shuffled again.
    """
    blocks = (
        grid
        if in_blocks
        else _assign_overlapping_blocks(grid, max(max_linear, max_rolling))
    )
    hour_window = Window.partitionBy(*keys, "_block").orderBy("_hour")
    cumulative_window = hour_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    rolling_window = hour_window.rowsBetween(-(max_rolling // 2), max_rolling // 2)
    helper_cols = {}
    for name in columns:
        helper_cols[f"_{name}_mean"] = avg(name).over(rolling_window)
        for suffix, expr in (
            ("", f"`{name}`"),
            ("_hour", f"if(`{name}` IS NULL, NULL, _hour)"),
        ):
            helper_cols[f"_{name}_left{suffix}"] = F.expr(
                f"last({expr}) IGNORE NULLS"
            ).over(cumulative_window)
            # lead finds the next non-null value in linear time, without a second, descending sort.
            helper_cols[f"_{name}_right{suffix}"] = F.expr(
                f"lead({expr}) IGNORE NULLS"
            ).over(hour_window)
    sources = {
        f"{name}_source": _source(name, max_linear, max_rolling) for name in columns
    }
    return (
        blocks.withColumn("_hour", clock.to_epoch_hour("ds"))
        .withColumns(helper_cols)
        .where(col("_block") == floor_div("_hour", _STEPS_PER_CHUNK))
        .withColumns(sources)
        .withColumns({name: _imputed_value(name) for name in columns})
        .drop("_hour", "_block", *helper_cols)
    )


def _source(name: str, max_linear: int, max_rolling: int) -> Column:
    gap_hours = col(f"_{name}_right_hour") - col(f"_{name}_left_hour") - 1
    return (
        when(col(name).isNotNull(), "observed")
        .when(gap_hours <= max_linear, "linear")
        .when(gap_hours <= max_rolling, "rolling")
        .otherwise("missing")
    )


def _imputed_value(name: str) -> Column:
    left = col(f"_{name}_left")
    right = col(f"_{name}_right")
    start = col(f"_{name}_left_hour")
    end = col(f"_{name}_right_hour")
    source = col(f"{name}_source")
    return (
        when(
            source == "linear",
            left + (right - left) * (col("_hour") - start) / (end - start),
        )
        .when(source == "rolling", col(f"_{name}_mean"))
        .otherwise(col(name))
    )
