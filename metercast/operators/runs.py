"""Queries over tracked training runs, and the quality gate a run must pass before deployment."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    col,
    concat,
    count,
    lit,
    max_by,
    posexplode,
    size,
    struct,
    try_element_at,
    when,
)

from metercast.functions.numbers import finite
from metercast.operators.ordering import head

ACTIVE_STATES = ("RUNNING", "PENDING")
TRAINING_PREFIX = "TRAINING_"

# Deployment thresholds for regression models. Each is an upper bound unless listed in `minima`.
GATE_THRESHOLDS = {"rmse": 0.9, "r2": 0.3, "mae": 0.8}


def last_metric(name: str) -> Column:
    """Return the last value logged for ``name`` in ``metrics``; null if missing or non-finite."""
    entries = F.filter("metrics", lambda entry: entry.metric_name == name)
    return finite(try_element_at(entries, lit(-1)).metric_value)


def failed_metrics(
    thresholds: Mapping[str, float] = GATE_THRESHOLDS, minima: Collection[str] = ()
) -> Column:
    """Return the sorted names of the metric columns that are null or violate their threshold."""

    def is_passing(name):
        value, threshold = col(name), thresholds[name]
        return value >= threshold if name in minima else value <= threshold

    failed = [
        when(is_passing(name), None).otherwise(lit(name)) for name in sorted(thresholds)
    ]
    return array_compact(array(*failed))


def passes_gate(
    thresholds: Mapping[str, float] = GATE_THRESHOLDS, minima: Collection[str] = ()
) -> Column:
    """Return a boolean column that is true when :func:`failed_metrics` is empty."""
    return size(failed_metrics(thresholds, minima)) == 0


def unpivot_metrics(
    df: DataFrame, keys: Sequence[str], metrics: Mapping[str, str]
) -> DataFrame:
    """Unpivot metric columns into (``name``, ``value``) rows for a run tracker.

    ``metrics`` maps each metric name to its source column.
    """
    values = [
        col(column).cast("double").alias(name) for name, column in metrics.items()
    ]
    return df.unpivot(list(keys), values, "name", "value")


def get_latest_active_runs(runs: DataFrame) -> DataFrame:
    """Return the latest pending or running run per experiment and property, with ``n_active``."""
    return (
        runs.where(col("run_state").isin(*ACTIVE_STATES))
        .groupBy("experiment_name", "property_id")
        .agg(
            F.max(struct("created_at", "run_id", "run_state")).alias("run"),
            count("*").alias("n_active"),
        )
        .select(
            "run.run_id",
            "experiment_name",
            "property_id",
            "run.run_state",
            "run.created_at",
            "n_active",
        )
    )


def final_epoch(runs: DataFrame) -> DataFrame:
    """Return each metric's last value in a run's final epoch, named with ``TRAINING_PREFIX``."""
    named_metrics = F.filter("metrics", lambda entry: entry.metric_name.isNotNull())
    return (
        runs.select(
            "run_id", "metrics", array_max(named_metrics.epoch_no).alias("epoch_no")
        )
        .select("run_id", "epoch_no", posexplode("metrics").alias("position", "entry"))
        .where("entry.metric_name IS NOT NULL AND entry.epoch_no = epoch_no")
        .groupBy(
            "run_id",
            concat(lit(TRAINING_PREFIX), "entry.metric_name").alias("metric_name"),
            "epoch_no",
        )
        .agg(finite(max_by("entry.metric_value", "position")).alias("metric_value"))
    )


def best_regression_runs(runs: DataFrame, top_n: int) -> DataFrame:
    """Return each experiment's ``top_n`` successful runs by lowest RMSE, with hyperparameters."""
    scored_runs = (
        runs.where(col("run_state") == "SUCCEEDED")
        .select(
            "experiment_name",
            "run_id",
            last_metric("rmse").alias("rmse"),
            *(
                try_element_at("params", lit(key)).alias(key)
                for key in ("alpha", "l1_ratio")
            ),
        )
        .where(col("rmse").isNotNull())
    )
    run_counts = scored_runs.groupBy("experiment_name").agg(count("*").alias("n_runs"))
    return (
        head(scored_runs, ["experiment_name"], ["rmse", "run_id"], top_n, "place")
        .join(run_counts, "experiment_name")
        .select(
            "experiment_name", "place", "run_id", "rmse", "alpha", "l1_ratio", "n_runs"
        )
    )
