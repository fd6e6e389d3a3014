"""Exploratory reports on metric samples: selectors, labels, resampling and counter rates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from metercast.functions.clock import MINUTE
from metercast.functions.labels import label, series_text, sorted_labels
from metercast.operators import telemetry
from metercast.operators.dashboards import WORKING_SET, is_pod_container, is_whole_node
from metercast.sources.inputs import read_input


def _load_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "metric_samples")


def select_metrics(
    spark: SparkSession, data_dir: str, metric: str = WORKING_SET
) -> DataFrame:
    """Select a metric's samples for whole nodes, pods and containers without an image."""
    selectors = {
        "nodes": is_whole_node(),
        "pods": is_pod_container(),
        "no_image": label("image") == "",
    }
    return telemetry.select(
        telemetry.filter_by_metric_names(_load_samples(spark, data_dir), metric),
        selectors,
    ).select(
        "selector", series_text(sorted_labels()).alias("series"), "ts", "sample_value"
    )


def label_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values of every label, such as model and node names, for dashboard filters."""
    return (
        telemetry.labels_by_series(_load_samples(spark, data_dir))
        .groupBy("label_name", "label_value")
        .agg(
            count("*").alias("n_series"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def series_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count series and distinct values per metric and label, to find high-cardinality labels."""
    return (
        telemetry.labels_by_series(_load_samples(spark, data_dir))
        .groupBy("metric_name", "label_name")
        .agg(
            F.sum("n_samples").alias("n_samples"),
            count_distinct("label_value").alias("approx_values"),
            count("*").alias("approx_series"),
        )
    )


def sample_and_hold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample every series to a 15-second grid, forward-filling each value until it is stale."""
    samples = _load_samples(spark, data_dir)
    points = telemetry.points(samples)
    resampled = telemetry.forward_fill_to_ticks(
        points, telemetry.SCRAPE_INTERVAL, telemetry.latest_time(samples)
    )
    return telemetry.with_series_text(resampled, samples).select(
        "metric_name", "series", "tick", col("value").alias("held_value"), "sample_ts"
    )


def counter_rates(
    spark: SparkSession, data_dir: str, window_minutes: Sequence[int] = (1, 10, 60)
) -> DataFrame:
    """Compute every counter's rate over trailing windows each minute, handling counter resets."""
    samples = _load_samples(spark, data_dir)
    counters = samples.where(col("metric_name").endswith("_total"))
    points = telemetry.points(counters)
    rates = telemetry.compute_rates(
        points, MINUTE, telemetry.latest_time(samples), window_minutes
    )
    return telemetry.with_series_text(rates, counters).select(
        "metric_name",
        "series",
        col("window").alias("window_minutes"),
        "tick",
        "n_samples",
        "increase",
        col("value").alias("rate"),
    )
