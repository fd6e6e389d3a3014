"""Resampling, rate calculation and state-run detection for labelled gauge and counter samples.

A series can have unbounded samples, so no window partition here covers a whole series. Samples are
first aggregated to one row per tick, then partitioned into blocks of ticks; a row is replicated to
the next block if its range overlaps it. Times are epoch microseconds until converted for output.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline_outer,
    lead,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    when,
)

from metercast.functions import clock
from metercast.functions.labels import series_id, series_text, sorted_labels
from metercast.functions.numbers import ceil_div, floor_div, is_finite

SCRAPE_INTERVAL = 15 * clock.SECOND
# Age at which a sample becomes stale and is no longer forward-filled.
MAX_AGE = 5 * clock.MINUTE
# How long a condition has to hold before its alert fires.
ALERT_PENDING_DURATION = clock.MINUTE

SERIES_KEY = ["series_hi", "series_lo"]

_TICKS_PER_BLOCK = 1440


def filter_by_metric_names(samples: DataFrame, *names: str) -> DataFrame:
    """Filter samples to the given metrics. The predicate is pushed down to the scan."""
    return samples.where(col("metric_name").isin(*names))


def select(samples: DataFrame, selectors: Mapping[str, Column]) -> DataFrame:
    """Return one row per sample and matching ``selector`` name, using a single scan."""
    matches = array(*(when(condition, name) for name, condition in selectors.items()))
    return samples.withColumn("selector", explode(matches)).where(
        col("selector").isNotNull()
    )


def latest_time(samples: DataFrame) -> Column:
    """Return the latest scrape time as a scalar subquery."""
    return samples.select(F.max("ts")).scalar()


def points(samples: DataFrame, **dimensions: Column) -> DataFrame:
    """Return finite samples as ``time`` and ``value``, with their series key and ``dimensions``."""
    return samples.where(is_finite("sample_value")).select(
        *(column.alias(name) for name, column in (series_id() | dimensions).items()),
        "metric_name",
        clock.to_micros("ts").alias("time"),
        col("sample_value").alias("value"),
    )


def with_series_text(df: DataFrame, samples: DataFrame) -> DataFrame:
    """Add a ``series`` column with each row's labels as text, formatted once per series."""
    series_names = (
        samples.select(
            *(key.alias(name) for name, key in series_id().items()), sorted_labels()
        )
        .toDF(*SERIES_KEY, "entries")
        .distinct()
        .select(*SERIES_KEY, series_text(col("entries")).alias("series"))
    )
    return df.join(series_names, SERIES_KEY)


def _series_columns(series_points: DataFrame) -> list[str]:
    return [name for name in series_points.columns if name not in ("time", "value")]


def _explode_blocks(slots: DataFrame, last_slot: Column) -> DataFrame:
    """Replicate each row to every ``block`` of ticks between its ``slot`` and ``last_slot``."""
    blocks = sequence(
        floor_div("slot", _TICKS_PER_BLOCK), floor_div(last_slot, _TICKS_PER_BLOCK)
    )
    return slots.withColumn("block", explode(blocks))


def _block_window():
    return Window.partitionBy(*SERIES_KEY, "block").orderBy("slot")


def _ticks_in_block(last_slot: Column) -> Column:
    """Explode the tick numbers from the row's ``slot`` to ``last_slot``, clipped to its block."""
    block_start = col("block") * _TICKS_PER_BLOCK
    first = greatest("slot", block_start)
    last = least(last_slot, block_start + (_TICKS_PER_BLOCK - 1))
    return explode(when(first <= last, sequence(first, last)))


def forward_fill_to_ticks(
    series_points: DataFrame, step: int, end: Column, max_age: int = MAX_AGE
) -> DataFrame:
    """Forward-fill each series' latest ``value`` and ``sample_ts`` to every ``tick`` up to ``end``.

    Timestamp ties resolve to the largest value. Ticks whose latest sample is stale are omitted.
    """
    series_cols = _series_columns(series_points)
    latest_samples = (
        series_points.groupBy(*series_cols, ceil_div("time", step).alias("slot"))
        .agg(F.max(struct("time", "value")).alias("sample"))
        .select(*series_cols, "slot", "sample.*")
    )
    last_fresh_slot = ceil_div(col("time") + max_age, step) - 1
    return (
        _explode_blocks(latest_samples, last_fresh_slot)
        .withColumn(
            "held_until", least(last_fresh_slot, lead("slot").over(_block_window()) - 1)
        )
        .withColumn("tick_no", _ticks_in_block(col("held_until")))
        .select(
            *series_cols,
            clock.from_micros(col("tick_no") * step).alias("tick"),
            "value",
            clock.from_micros(col("time")).alias("sample_ts"),
        )
        .where(col("tick") <= end)
    )


def rise(previous: Column, value: Column) -> Column:
    """Return the counter increase, treating any decrease as a reset to zero."""
    return when(value < previous, value).otherwise(value - previous)


def _slot_increases(series_points: DataFrame, step: int) -> DataFrame:
    """Compute each counter's increase, sample count, and first and last sample within each tick."""
    series_cols = _series_columns(series_points)
    previous = F.lag("value").over(
        Window.partitionBy(*SERIES_KEY, "slot").orderBy("time")
    )
    return (
        series_points.groupBy(*series_cols, "time")
        .agg(F.max("value").alias("value"))
        .withColumn("slot", ceil_div("time", step))
        .withColumn("rise", coalesce(rise(previous, col("value")), lit(0.0)))
        .groupBy(*series_cols, "slot")
        .agg(
            count("*").alias("n_samples"),
            F.sum("rise").alias("increase"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            min_by("value", "time").alias("first_value"),
            max_by("value", "time").alias("last_value"),
        )
    )


def _roll_up_windows(
    slots: DataFrame, series_cols: Sequence[str], windows: Sequence[int]
) -> DataFrame:
    """Roll ticks up into windows, adding the increase between two ticks if both are in range."""
    previous_in_window = col("previous_slot") > col("tick_no") - col("window")
    return (
        _explode_blocks(slots, col("slot") + (max(windows) - 1))
        .withColumns(
            {
                "previous_slot": F.lag("slot").over(_block_window()),
                "link": rise(
                    F.lag("last_value").over(_block_window()), col("first_value")
                ),
            }
        )
        .withColumn("window", explode(lit(list(windows))))
        .withColumn("tick_no", _ticks_in_block(col("slot") + col("window") - 1))
        .groupBy(*series_cols, "block", "window", "tick_no")
        .agg(
            F.sum("n_samples").alias("n_samples"),
            F.sum(
                col("increase") + when(previous_in_window, col("link")).otherwise(0.0)
            ).alias("increase"),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            max_by("last_value", "last_time").alias("last_value"),
        )
    )


def window_summaries(
    series_points: DataFrame, step: int, windows: Sequence[int]
) -> DataFrame:
    """Aggregate each series' samples over (tick - window, tick], with window sizes given in ticks.

    Each row has ``n_samples``, the reset-adjusted counter ``increase``, the ``seconds`` between the
    first and last sample, and the ``last_value``.
    """
    series_cols = _series_columns(series_points)
    slots = _slot_increases(series_points, step)
    if tuple(windows) == (1,):
        summaries = slots.withColumns({"window": lit(1), "tick_no": col("slot")})
    else:
        summaries = _roll_up_windows(slots, series_cols, windows)
    return summaries.select(
        *series_cols,
        "window",
        clock.from_micros(col("tick_no") * step).alias("tick"),
        "n_samples",
        "increase",
        ((col("last_time") - col("first_time")) / clock.SECOND).alias("seconds"),
        "last_value",
    )


def compute_rates(
    series_points: DataFrame, step: int, end: Column, windows: Sequence[int] = (1,)
) -> DataFrame:
    """Compute each counter's per-second rate across the samples in each window, as ``value``."""
    return (
        window_summaries(series_points, step, windows)
        .where((col("n_samples") > 1) & (col("tick") <= end))
        .withColumn("value", col("increase") / col("seconds"))
    )


def resample_to_ticks(
    samples: DataFrame,
    gauges: Sequence[str] = (),
    counters: Sequence[str] = (),
    step: int = clock.MINUTE,
    rate_ticks: int = 1,
    only: Column | None = None,
    **dimensions: Column,
) -> DataFrame:
    """Resample the given gauges and counter rates to one ``value`` per series and ``tick``.

    To compute sums or ratios of metrics, aggregate :func:`metric_value` by tick and ``dimensions``.
    """
    end = latest_time(samples)
    filtered = samples if only is None else samples.where(only)
    resampled_dfs = []
    if gauges:
        resampled_dfs.append(
            forward_fill_to_ticks(
                points(filter_by_metric_names(filtered, *gauges), **dimensions),
                step,
                end,
            )
        )
    if counters:
        resampled_dfs.append(
            compute_rates(
                points(filter_by_metric_names(filtered, *counters), **dimensions),
                step,
                end,
                [rate_ticks],
            )
        )
    first, *rest = (
        df.select("tick", "metric_name", *dimensions, "value") for df in resampled_dfs
    )
    return first.unionByName(rest[0]) if rest else first


def metric_value(*metrics: str) -> Column:
    """Return ``value`` for rows of the given metrics, and null otherwise."""
    return when(col("metric_name").isin(*metrics), col("value"))


def _merge_intervals(
    intervals: DataFrame, keys: Sequence[str], max_gap: int | None
) -> DataFrame:
    """Merge adjacent same-state intervals per key. A non-null ``next_time`` closes a run."""
    window = Window.partitionBy(*keys).orderBy("first_time")

    def lag(column):
        return F.lag(column).over(window)

    continues_run = (lag("state") == col("state")) & lag("next_time").isNull()
    if max_gap is not None:
        continues_run &= col("first_time") - lag("last_time") <= max_gap
    return (
        intervals.withColumn("starts", ~coalesce(continues_run, lit(False)))
        .withColumn("following", coalesce("next_time", lead("first_time").over(window)))
        .withColumn("run", count_if("starts").over(window))
        .groupBy(*keys, "run", "state")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            max_by("following", "last_time").alias("next_time"),
            F.sum("n_points").alias("n_points"),
            F.max("peak").alias("peak"),
        )
    )


def runs(
    states: DataFrame, keys: Sequence[str], max_gap: int | None = None
) -> DataFrame:
    """Merge consecutive rows with the same ``state`` into maximal runs (gaps and islands).

    Input rows need a ``state``, a ``value`` and a ``time`` that is unique per key. Each run has a
    ``first_time``, ``last_time``, ``next_time`` (the start of the next run), ``n_points`` and
    ``peak`` value. Runs are first computed per hour. Only an hour's first and last run can cross an
    hour boundary, so only those are shuffled to a single task per key.
    """
    intervals = states.select(
        *keys,
        floor_div("time", clock.HOUR).alias("hour"),
        "state",
        col("time").alias("first_time"),
        col("time").alias("last_time"),
        lit(None).cast("long").alias("next_time"),
        lit(1).alias("n_points"),
        col("value").alias("peak"),
    )
    is_interior_run = (col("run") > 1) & col("next_time").isNotNull()
    hourly_runs = _merge_intervals(intervals, [*keys, "hour"], max_gap).withColumn(
        "apart", when(is_interior_run, col("first_time"))
    )
    time_cols = ("first_time", "last_time", "next_time")
    return (
        _merge_intervals(hourly_runs, [*keys, "apart"], max_gap)
        .withColumns({name: clock.from_micros(col(name)) for name in time_cols})
        .drop("apart", "run")
    )


def alerts(
    active_ticks: DataFrame,
    keys: Sequence[str],
    step: int = SCRAPE_INTERVAL,
    pending_duration: int = ALERT_PENDING_DURATION,
) -> DataFrame:
    """Return one alert per run of consecutive ``active_ticks``, with its ``peak`` value."""
    states = active_ticks.withColumns(
        {"time": clock.to_micros("tick"), "state": lit(True)}
    )
    fires_at = clock.add_micros("first_time", pending_duration)
    return runs(states, keys, max_gap=step).select(
        *keys,
        col("first_time").alias("pending_at"),
        when(fires_at <= col("last_time"), fires_at).alias("firing_at"),
        col("last_time").alias("last_tick"),
        "peak",
    )


def labels_by_series(samples: DataFrame) -> DataFrame:
    """Return one row per series and non-empty label, with the series' sample count and time span.

    Samples are aggregated by series before labels are exploded, so later steps are cheap and exact.
    """
    return (
        samples.groupBy("metric_name", sorted_labels().alias("entries"))
        .agg(
            count("*").alias("n_samples"),
            F.min("ts").alias("first_seen"),
            F.max("ts").alias("last_seen"),
        )
        .select("*", inline_outer("entries").alias("label_name", "label_value"))
        .where(col("label_value") != "")
        .drop("entries")
    )
