"""Match predictions to actuals and compute forecast accuracy reports."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    date_from_unix_date,
    first,
    lag,
    lit,
    max_by,
    percentile_approx,
    try_divide,
    when,
)

from metercast.functions import clock, errors
from metercast.functions.numbers import finite, is_finite
from metercast.operators.days import concat_adjacent_days
from metercast.operators.ordering import forward_fill, head
from metercast.operators.readings import (
    actuals,
    prune_to_event_range,
    floored,
    filter_usable,
)
from metercast.session import materialize
from metercast.settings import DEFAULT_RULE, HORIZON, RetrainRule

# Round errors before comparing them, so floating-point summation order can't change the result.
COMPARED_DECIMALS = 9

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_timeline(
    readings: DataFrame, log: DataFrame, n_partitions: int | None = None
) -> DataFrame:
    """Return one row per property and ``ds`` with an actual ``y`` or a prediction log entry.

    ``yhat`` and ``origin`` come from the latest finite prediction, ``n_predictions`` counts finite
    predictions, and ``logged`` indicates whether any log entry exists. A single aggregation over
    the union replaces two aggregations and a full outer join.

    If ``n_partitions`` is set, rows are repartitioned before aggregating. Use it for full
    histories, where partial aggregation would make each scan task hold every hour it reads.
    """
    measured = filter_usable(readings).select("property_id", "ds", "seq", "consumption")
    predicted = log.select(
        "property_id", "ds", "seq", "origin", finite("yhat").alias("yhat")
    )

    def get_latest(value_col, required_col):
        return max_by(value_col, when(col(required_col).isNotNull(), col("seq")))

    combined = measured.unionByName(predicted, allowMissingColumns=True)
    return (
        (
            combined.repartition(n_partitions, "property_id", "ds")
            if n_partitions
            else combined
        )
        .groupBy("property_id", "ds")
        .agg(
            floored(get_latest("consumption", "consumption")).alias("y"),
            get_latest("yhat", "yhat").alias("yhat"),
            get_latest("origin", "yhat").alias("origin"),
            count("yhat").alias("n_predictions"),
            bool_or(col("origin").isNotNull()).alias("logged"),
        )
    )


def has_actual_and_prediction() -> Column:
    """Return a predicate for timeline rows that have both an actual and a prediction."""
    return col("y").isNotNull() & col("yhat").isNotNull()


def pairs(readings: DataFrame, log: DataFrame) -> DataFrame:
    """Pair each actual with the latest finite prediction logged for its hour."""
    return (
        build_timeline(prune_to_event_range(readings, log), log)
        .where(has_actual_and_prediction())
        .drop("logged")
    )


def latest_predictions(log: DataFrame, *keys: str) -> DataFrame:
    """Return the latest finite ``yhat`` for each combination of ``keys``."""
    return (
        log.where(is_finite("yhat"))
        .groupBy(*keys)
        .agg(max_by("yhat", "seq").alias("yhat"))
    )


def _is_breached(rule: RetrainRule) -> Column:
    return rule.breached(
        F.round("mae", COMPARED_DECIMALS), F.round("mape", COMPARED_DECIMALS)
    )


def errors_by_property(readings: DataFrame, log: DataFrame) -> DataFrame:
    """Compute all error metrics for each property in the prediction log."""
    return (
        build_timeline(prune_to_event_range(readings, log), log)
        .where("logged")
        .groupBy("property_id")
        .agg(
            errors.pair_count().alias("n_pairs"),
            errors.mae().alias("mae"),
            errors.mse().alias("mse"),
            errors.rmse().alias("rmse"),
            errors.mape(smallest=errors.EPSILON).alias("mape"),
            errors.r2().alias("r2"),
        )
    )


def errors_by_step(readings: DataFrame, log: DataFrame) -> DataFrame:
    """Compute error metrics by lead time in hours. Every origin's forecast for an hour counts."""
    lead_time = clock.to_micros("ds") - clock.to_micros("origin")
    in_horizon = (lead_time % clock.HOUR == 0) & lead_time.between(
        clock.HOUR, HORIZON * clock.HOUR
    )
    with_step = log.where(in_horizon).withColumn(
        "step", (lead_time / clock.HOUR).cast("int")
    )
    return (
        latest_predictions(with_step, "property_id", "ds", "step")
        .join(actuals(prune_to_event_range(readings, log)), ["property_id", "ds"])
        .groupBy("step")
        .agg(
            count("*").alias("n_pairs"),
            count_distinct("property_id").alias("n_properties"),
            errors.mae().alias("mae"),
            errors.rmse().alias("rmse"),
            errors.mape().alias("mape"),
            errors.bias().alias("bias"),
        )
    )


def errors_by_model(paired: DataFrame, models: DataFrame) -> DataFrame:
    """Compute each model's error metrics while live, and compare its MAE with its predecessor's.

    Model publications and forecasts are unioned into one timeline. Forward-filling ``run_id``
    attributes each forecast to the live model and links each model to the one it replaced.
    """
    forecasts = paired.groupBy("property_id", col("origin").alias("time")).agg(
        count("*").alias("n"),
        F.sum(errors.absolute_error()).alias("absolute"),
        F.sum(errors.percentage_error()).alias("percentage"),
    )
    events = (
        models.select(
            "property_id", col("published_at").alias("time"), "model_version", "run_id"
        )
        .unionByName(forecasts, allowMissingColumns=True)
        .withColumn("is_forecast", col("run_id").isNull())
    )
    order_by = ["time", "is_forecast", "model_version", "run_id"]
    metrics = materialize(
        forward_fill(events, ["property_id"], order_by, "run_id", "preceding_run")
        .withColumn("run_id", coalesce("run_id", "preceding_run"))
        .where(col("run_id").isNotNull())
        .groupBy("property_id", "run_id")
        .agg(
            F.max("model_version").alias("model_version"),
            F.max(when(~col("is_forecast"), col("preceding_run"))).alias(
                "previous_run"
            ),
            coalesce(F.sum("n"), lit(0)).alias("n_pairs"),
            (F.sum("absolute") / F.sum("n")).alias("mae"),
            (F.sum("percentage") / F.sum("n")).alias("mape"),
        )
    )
    previous_metrics = metrics.select(
        "property_id",
        col("run_id").alias("previous_run"),
        col("mae").alias("previous_mae"),
    )
    return metrics.join(
        previous_metrics, ["property_id", "previous_run"], "left"
    ).select(
        "property_id",
        "model_version",
        "n_pairs",
        "mae",
        "mape",
        "previous_mae",
        (col("mae") < col("previous_mae")).alias("improved"),
    )


def skill(readings: DataFrame, log: DataFrame) -> DataFrame:
    """Compute each property's skill score against a 24-hour seasonal naive baseline."""
    window = Window.partitionBy("property_id").orderBy(clock.to_micros("ds"))
    return (
        build_timeline(prune_to_event_range(readings, log, hours_before=24), log)
        .where(col("y").isNotNull())
        .withColumn(
            "baseline", first("y").over(window.rangeBetween(-clock.DAY, -clock.DAY))
        )
        .where(has_actual_and_prediction() & col("baseline").isNotNull())
        .groupBy("property_id")
        .agg(
            count("*").alias("n_pairs"),
            errors.mae().alias("model_mae"),
            errors.mae(yhat="baseline").alias("baseline_mae"),
        )
        .withColumn("skill", 1 - try_divide("model_mae", "baseline_mae"))
    )


def naive_breaches(days: DataFrame, rule: RetrainRule = DEFAULT_RULE) -> DataFrame:
    """Compute daily errors and threshold breaches, using the previous day as the forecast."""
    metrics = errors.horizon_errors("y", "yesterday")
    return (
        days.withColumn("yesterday", concat_adjacent_days("y", ["property_id"], -1, -1))
        .select(
            "property_id",
            date_from_unix_date(col("day").cast("int")).alias("reading_date"),
            metrics["n"].alias("n_pairs"),
            metrics["mae"].alias("mae"),
            metrics["mape"].alias("mape"),
        )
        .where(col("n_pairs") > 0)
        .withColumn("breached", _is_breached(rule))
    )


def rolling(paired: DataFrame, rule: RetrainRule = DEFAULT_RULE) -> DataFrame:
    """Compute the monitor's rolling MAE, MAPE and breach flag for each full window of pairs."""
    window = Window.partitionBy("property_id").orderBy("ds")
    trailing_window = window.rowsBetween(1 - rule.window, Window.currentRow)
    return (
        paired.select(
            "property_id",
            "ds",
            lag("ds", rule.window - 1).over(window).alias("window_start"),
            errors.mae().over(trailing_window).alias("mae"),
            errors.mape().over(trailing_window).alias("mape"),
        )
        .where(col("window_start").isNotNull())
        .withColumn("breached", _is_breached(rule))
    )


def worst_per_day(paired: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` properties with the highest MAE on each date."""
    daily = paired.groupBy(
        col("ds").cast("date").alias("reading_date"), "property_id"
    ).agg(
        count("*").alias("n_pairs"),
        errors.mae().alias("mae"),
        errors.mape().alias("mape"),
    )
    order_by = [F.round("mae", COMPARED_DECIMALS).desc(), "property_id"]
    return head(daily, ["reading_date"], order_by, top_n, "place").select(
        "reading_date", "place", "property_id", "n_pairs", "mae", "mape"
    )


def absolute_error_quantiles(
    paired: DataFrame,
    quantiles: Mapping[str, float] = QUANTILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute approximate quantiles of each property's absolute error using a mergeable sketch."""
    error = errors.absolute_error()
    sketch = percentile_approx(error, list(quantiles.values()), int(1 / rank_error))
    return paired.groupBy("property_id").agg(
        count("*").alias("n_pairs"),
        *(sketch[i].alias(name) for i, name in enumerate(quantiles)),
        F.max(error).alias("max_error"),
    )
