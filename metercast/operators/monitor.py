"""Monitor forecast errors and decide which properties need retraining.

Each property has a cursor. Only later hours are evaluated, and triggering a retrain advances it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    expr,
    get,
    hour,
    inline,
    least,
    lit,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from metercast.functions import clock, errors
from metercast.functions.numbers import bit_mask, finite
from metercast.operators.accuracy import has_actual_and_prediction, build_timeline
from metercast.operators.joins import Ranges, skew_aware_join
from metercast.operators.ordering import last_n_per_key
from metercast.operators.readings import clean, identified
from metercast.session import materialize
from metercast.settings import DEFAULT_RULE, HORIZON, RetrainRule

_PROPERTY_KEY = ["property_id"]


def log_bounds(log: DataFrame) -> DataFrame:
    """Return each property's log row count, first/last hour by arrival order, and min/max hour."""
    return log.groupBy("property_id").agg(
        count("*").alias("n_logged"),
        min_by("ds", "seq").alias("first_ds"),
        max_by("ds", "seq").alias("last_ds"),
        F.min("ds").alias("min_ds"),
        F.max("ds").alias("max_ds"),
    )


def check_readiness(readings: DataFrame, log: DataFrame) -> DataFrame:
    """Return :func:`log_bounds` with ``ready`` set if the readings reach the last logged hour."""
    latest = readings.groupBy("property_id").agg(
        F.max("reading_time").alias("newest_reading")
    )
    is_ready = coalesce(col("newest_reading") >= col("last_ds"), lit(False))
    return (
        log_bounds(log)
        .join(latest, "property_id", "left")
        .withColumn("ready", is_ready)
    )


def current_cursors(cursor_updates: DataFrame) -> DataFrame:
    """Return each property's most recently written cursor, even if it moved backwards."""
    return cursor_updates.groupBy("property_id").agg(
        max_by("cursor_time", "seq").alias("cursor_time")
    )


def _with_cursor_range(bounds: DataFrame, cursors: DataFrame) -> DataFrame:
    return bounds.join(cursors, "property_id", "left").withColumns(
        {
            "cursor_time": coalesce("cursor_time", "first_ds"),
            "until_time": col("last_ds"),
        }
    )


def pair_by_position(cleaned: DataFrame, log: DataFrame, n: int) -> DataFrame:
    """Join each property's last ``n`` readings and log rows on position rather than timestamp."""
    actuals = last_n_per_key(cleaned, _PROPERTY_KEY, ["ds", "seq"], n).select(
        "property_id", "from_end", col("ds").alias("actual_ds"), "y"
    )
    predictions = last_n_per_key(log, _PROPERTY_KEY, ["seq"], n).select(
        "property_id",
        "from_end",
        col("ds").alias("predicted_ds"),
        finite("yhat").alias("yhat"),
    )
    return actuals.join(predictions, ["property_id", "from_end"])


def _trailing_time_ranges(
    readings: DataFrame, bounds: DataFrame, n_times: int
) -> DataFrame:
    """Return a short (``start``, ``last_ds``] range covering each property's last distinct times."""
    newest_first = Window.partitionBy("property_id").orderBy(desc("day"))
    # Exclude the latest day's hours from the count, as they may fall after the end of the range.
    running_hours = F.sum("n_hours").over(newest_first) - F.first("n_hours").over(
        newest_first
    )
    return (
        identified(readings)
        .groupBy("property_id", clock.to_epoch_day("ds").alias("day"))
        .agg(bit_count(bit_or(bit_mask(hour("ds")))).alias("n_hours"))
        .join(bounds, "property_id")
        .where(col("day") <= clock.to_epoch_day("last_ds"))
        .withColumn("n_later", running_hours - col("n_hours"))
        .where(col("n_later") < n_times)
        .groupBy("property_id", "last_ds")
        .agg(clock.from_micros(F.min("day") * clock.DAY - 1).alias("start"))
    )


def audit_alignment(readings: DataFrame, log: DataFrame, n: int = HORIZON) -> DataFrame:
    """Return each log's last ``n`` positional pairs and their timestamp offsets in hours."""
    ranges = Ranges(
        _trailing_time_ranges(readings, log_bounds(log), n), "start", "last_ds"
    )
    trailing_readings = ranges.select(readings, "reading_time")
    return pair_by_position(clean(trailing_readings), log, n).withColumn(
        "shift_hours", clock.hours_between("actual_ds", "predicted_ds")
    )


def _with_verdict(
    stats: DataFrame, pred_count_col: str, rule: RetrainRule
) -> DataFrame:
    """Derive ``status`` and ``next_cursor`` from each property's counts and error metrics."""
    has_enough_rows = least("n_actuals", pred_count_col) >= rule.window
    is_evaluated = col("ready") & has_enough_rows
    status = (
        when(~col("ready"), "waiting")
        .when(~has_enough_rows, "too_few")
        .when(~rule.covered(col(pred_count_col), col("n_actuals")), "sparse")
        .when(rule.breached(col("mae"), col("mape")), "retrain")
        .otherwise("ok")
    )
    triggered = col("status") == "retrain"
    return stats.withColumn("status", status).select(
        "property_id",
        "cursor_time",
        "until_time",
        "n_actuals",
        pred_count_col,
        "status",
        when(is_evaluated, col("mae")).alias("mae"),
        when(is_evaluated, col("mape")).alias("mape"),
        when(triggered, col("until_time"))
        .otherwise(col("cursor_time"))
        .alias("next_cursor"),
    )


def decide_by_position(
    readings: DataFrame,
    log: DataFrame,
    cursors: DataFrame,
    rule: RetrainRule = DEFAULT_RULE,
) -> DataFrame:
    """Evaluate each logged property on its last readings and log rows, paired by position."""
    ranges = Ranges(
        _with_cursor_range(check_readiness(readings, log), cursors),
        "cursor_time",
        "until_time",
    )
    actuals = materialize(clean(ranges.select(readings, "reading_time")).drop("temp"))
    predictions = ranges.open_ended().select(log, "ds")
    metrics = (
        pair_by_position(actuals, predictions, rule.window)
        .groupBy("property_id")
        .agg(errors.mae().alias("mae"), errors.mape().alias("mape"))
    )

    def count_by_property(df, name):
        return df.groupBy("property_id").agg(count("*").alias(name))

    stats = (
        ranges.rows.join(count_by_property(actuals, "n_actuals"), "property_id", "left")
        .join(count_by_property(predictions, "n_preds"), "property_id", "left")
        .join(metrics, "property_id", "left")
        .fillna(0, ["n_actuals", "n_preds"])
    )
    return _with_verdict(stats, "n_preds", rule)


def decide_by_time(
    readings: DataFrame,
    log: DataFrame,
    cursors: DataFrame,
    rule: RetrainRule = DEFAULT_RULE,
) -> DataFrame:
    """Evaluate each logged property on its latest actuals and predictions, paired by hour."""
    lower_bound = least("cursor_time", clock.add_micros("until_time", -1))
    ranges = Ranges(_with_cursor_range(log_bounds(log), cursors), lower_bound)
    readings = ranges.prune(readings, "reading_time")
    in_range = clock.in_time_range("ds", col("cursor_time"), col("until_time"))
    reaches_end = col("ds") >= col("until_time")
    newest_first = (
        Window.partitionBy("property_id")
        .orderBy(desc("ds"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    actuals = (
        build_timeline(readings, log)
        .where(col("y").isNotNull())
        .withColumnRenamed("property_id", "measured_id")
    )
    join_condition = (col("property_id") == col("measured_id")) & (
        in_range | reaches_end
    )
    recent_y = when(in_range & (col("pairs_from_end") <= rule.window), col("y"))
    stats = (
        ranges.rows.join(actuals, join_condition, "left")
        .withColumn(
            "pairs_from_end",
            count_if(in_range & has_actual_and_prediction()).over(newest_first),
        )
        .groupBy("property_id", "cursor_time", "until_time")
        .agg(
            (count_if(reaches_end) > 0).alias("ready"),
            count_if(in_range).alias("n_actuals"),
            count_if(in_range & has_actual_and_prediction()).alias("n_pairs"),
            errors.mae(recent_y).alias("mae"),
            errors.mape(recent_y).alias("mape"),
        )
    )
    return _with_verdict(stats, "n_pairs", rule)


def _logged_origins(log: DataFrame) -> DataFrame:
    origins = log.select("property_id", "origin").dropna().distinct()
    return origins.withColumn("hour", clock.to_epoch_hour("origin"))


def _actual_and_forecast_events(readings: DataFrame, log: DataFrame) -> DataFrame:
    """Union each property's actuals and forecast ends, from ``first_cursor`` to its last actual."""
    forecast_ends = (
        _logged_origins(log)
        .groupBy("property_id", "hour")
        .agg(F.min("origin").alias("origin"), count("*").alias("n_origins"))
        .withColumn("ds", clock.add_hours("origin", HORIZON))
        .drop("hour")
    )
    first_origins = log.groupBy("property_id").agg(F.min("origin").alias("origin"))
    events = (
        build_timeline(
            Ranges(first_origins, "origin").prune(readings, "reading_time"), log
        )
        .where(col("y").isNotNull())
        .select("property_id", "ds", "y", "yhat")
        .unionByName(forecast_ends, allowMissingColumns=True)
    )
    per_property = Window.partitionBy("property_id")
    first_cursor = F.min(clock.add_hours("origin", 1)).over(per_property)
    last_actual = F.max(when(col("y").isNotNull(), col("ds"))).over(per_property)
    return events.withColumns(
        {"first_cursor": first_cursor, "last_actual": last_actual}
    ).where(clock.in_time_range("ds", col("first_cursor"), col("last_actual")))


def forecast_outcomes(
    readings: DataFrame, log: DataFrame, window: int = HORIZON
) -> DataFrame:
    """Compute cursor-independent metrics for each logged origin whose horizon the actuals reach.

    These are ``mae`` and ``mape`` over the last ``window`` pairs up to ``until_time``, and running
    counts of ``pairs`` and ``actuals`` since the property's ``first_cursor``, one hour after its
    first origin. Counts since any later cursor can be derived by subtraction.

    Origins in the same hour share the same pairs, so the first represents all ``n_origins``.
    This limits the output to one row per property and hour, regardless of log volume.
    """
    per_property = Window.partitionBy("property_id")
    running = per_property.orderBy("ds").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    latest_pairs = per_property.orderBy("pairs").rangeBetween(
        1 - window, Window.currentRow
    )
    counts = {
        "actuals": count("y").over(running),
        "pairs": errors.pair_count().over(running),
    }
    metrics = {
        "mae": errors.mae().over(latest_pairs),
        "mape": errors.mape().over(latest_pairs),
    }
    is_forecast_end = col("origin").isNotNull()
    n_origins = expr("IF(ds < last_actual, n_origins, 1) AS n_origins")
    return (
        _actual_and_forecast_events(readings, log)
        .withColumns(counts)
        .where(has_actual_and_prediction() | is_forecast_end)
        .withColumns(metrics | {"until_time": col("ds")})
        .where(is_forecast_end)
        .select(
            "property_id",
            "origin",
            "until_time",
            "first_cursor",
            n_origins,
            *counts,
            *metrics,
        )
    )


def _collect_sorted_outcomes(outcomes: DataFrame) -> DataFrame:
    """Collect each property's ``outcomes``, sorted by origin. Each hour adds one small struct."""
    outcome = struct(
        "origin", "until_time", "n_origins", "pairs", "actuals", "mae", "mape"
    )
    return outcomes.groupBy("property_id", "first_cursor").agg(
        sort_array(collect_list(outcome)).alias("outcomes"),
        F.sum("n_origins").alias("n_origins"),
    )


def _fold_retrain_rule(rule: RetrainRule) -> Column:
    """Fold the rule over ``outcomes``, tracking retrain indices and the evaluation count."""

    def make_state(pairs, actuals, n_evaluated, retrain_indices):
        return struct(
            pairs.alias("pairs"),
            actuals.alias("actuals"),
            n_evaluated.alias("n_judged"),
            retrain_indices.alias("fired"),
        )

    def update_state(acc, outcome):
        n_pairs = outcome.pairs - acc.pairs
        is_evaluated = n_pairs >= rule.window
        triggered = (
            is_evaluated
            & rule.covered(n_pairs, outcome.actuals - acc.actuals)
            & rule.breached(outcome.mae, outcome.mape)
        )
        # A retrain advances the cursor, leaving no pairs for other origins in the same hour.
        indices = array_append(acc.fired, outcome.place)
        retrain_state = make_state(
            outcome.pairs, outcome.actuals, acc.n_judged + 1, indices
        )
        n_evaluated = acc.n_judged + is_evaluated.cast("long") * outcome.n_origins
        return when(triggered, retrain_state).otherwise(
            make_state(acc.pairs, acc.actuals, n_evaluated, acc.fired)
        )

    zero = lit(0).cast("long")
    initial_state = make_state(zero, zero, zero, array().cast("array<int>"))
    indexed_outcomes = transform(
        "outcomes", lambda outcome, i: outcome.withField("place", i)
    )
    return aggregate(indexed_outcomes, initial_state, update_state)


def replay_retrain_rule(
    readings: DataFrame, log: DataFrame, rule: RetrainRule = DEFAULT_RULE
) -> DataFrame:
    """Evaluate completed forecasts in origin order, advancing the cursor and counting retrains."""
    first_per_hour = _replay_hours(
        forecast_outcomes(readings, log, rule.window), rule
    ).select(
        "property_id",
        clock.to_epoch_hour("origin").alias("hour"),
        struct("*").alias("first"),
    )
    first = col("first")
    is_first = col("origin") == col("first.origin")
    after_retrain = first["fired"] & ~is_first
    cursor_time = when(after_retrain, first["until_time"]).otherwise(
        first["cursor_time"]
    )
    return (
        skew_aware_join(_logged_origins(log), first_per_hour, ["property_id", "hour"])
        .where(is_first | (first["n_origins"] > 1))
        .select(
            "property_id",
            "origin",
            cursor_time.alias("cursor_time"),
            clock.add_hours("origin", HORIZON).alias("until_time"),
            when(after_retrain, 0).otherwise(first["n_pairs"]).alias("n_pairs"),
            *(
                when(~after_retrain, first[name]).alias(name)
                for name in ("mae", "mape")
            ),
            (first["fired"] & is_first).alias("fired"),
            "first.retrains",
        )
    )


def _replay_hours(outcomes: DataFrame, rule: RetrainRule) -> DataFrame:
    """Evaluate the first origin of each hour, the only one that can trigger a retrain."""
    by_origin = Window.partitionBy("property_id").orderBy("origin")
    preceding = by_origin.rowsBetween(Window.unboundedPreceding, -1)

    def value_at_last_retrain(column, default):
        return coalesce(F.max(when(col("fired"), col(column))).over(preceding), default)

    n_pairs = col("pairs") - value_at_last_retrain("pairs", lit(0))
    # Duplicate the outcomes that triggered a retrain so a count flags them without an array search.
    retrains = transform(_fold_retrain_rule(rule).fired, lambda i: get("outcomes", i))
    return (
        _collect_sorted_outcomes(outcomes)
        .select("property_id", "first_cursor", inline(concat("outcomes", retrains)))
        .groupBy(*outcomes.columns)
        .agg((count("*") > 1).alias("fired"))
        .select(
            "property_id",
            "origin",
            value_at_last_retrain("until_time", "first_cursor").alias("cursor_time"),
            "until_time",
            n_pairs.alias("n_pairs"),
            when(n_pairs >= rule.window, col("mae")).alias("mae"),
            when(n_pairs >= rule.window, col("mape")).alias("mape"),
            "fired",
            count_if("fired").over(by_origin).alias("retrains"),
            "n_origins",
        )
    )


def sweep_thresholds(
    outcomes: DataFrame, max_maes: Sequence[float], max_mapes: Sequence[float]
) -> DataFrame:
    """Compute :func:`replay_retrain_rule` totals for all threshold combinations in one pass."""
    threshold_cols = ["max_mae", "max_mape"]
    grid = inline(
        array(
            *(
                struct(
                    lit(float(mae)).alias("max_mae"), lit(float(mape)).alias("max_mape")
                )
                for mae in max_maes
                for mape in max_mapes
            )
        )
    )
    n_retrains = size("walk.fired").cast("long")
    totals = (
        _collect_sorted_outcomes(outcomes)
        .select("outcomes", "n_origins", grid)
        .withColumn(
            "walk", _fold_retrain_rule(RetrainRule(col("max_mae"), col("max_mape")))
        )
        .groupBy(*threshold_cols)
        .agg(
            F.sum("n_origins").alias("n_origins"),
            F.sum("walk.n_judged").alias("n_judged"),
            F.sum(n_retrains).alias("n_fired"),
            count_if(n_retrains > 0).alias("n_properties"),
            F.max(n_retrains).alias("max_retrains"),
        )
    )
    return (
        outcomes.sparkSession.range(1)
        .select(grid)
        .join(totals, threshold_cols, "left")
        .fillna(0)
    )
