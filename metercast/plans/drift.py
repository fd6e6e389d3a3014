"""Drift reports for model features, targets and predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from metercast.operators import drift
from metercast.operators.accuracy import build_timeline
from metercast.session import estimate_num_tasks
from metercast.sources.inputs import read_input, read_inputs
from metercast.sources.schemas import LAB_FEATURES


def _load_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "lab_samples")


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each product's features for drift between its reference and current samples."""
    return drift.detect_feature_drift(_load_samples(spark, data_dir), LAB_FEATURES)


def weekly_dataset_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count drifted features per product and week, and flag weeks where at least half drifted."""
    return drift.detect_weekly_drift(_load_samples(spark, data_dir), LAB_FEATURES)


def target_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each property's latest week of consumption and predictions against earlier weeks."""
    value_cols = [col("y").alias("target"), col("yhat").alias("prediction")]
    readings, log = read_inputs(spark, data_dir, "meter_readings", "prediction_log")
    values = (
        build_timeline(
            readings, log, estimate_num_tasks(spark, readings.count() + log.count())
        )
        .unpivot(["property_id", "ds"], value_cols, "kind", "value")
        .where(col("value").isNotNull())
    )
    return drift.detect_recent_drift(values, ["property_id", "kind"])


def feature_drift_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen all samples for drift in one scan, with an approximate distance per feature."""
    return drift.estimate_feature_drift(_load_samples(spark, data_dir), LAB_FEATURES)


def dataset_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a content hash for each reference and current dataset."""
    keys = ["model_name", "dataset_role"]
    return drift.compute_fingerprints(
        _load_samples(spark, data_dir), keys, [*LAB_FEATURES, "quality"]
    )
