"""Accuracy reports for logged forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from metercast.operators import accuracy, outlooks
from metercast.operators.days import actual_days
from metercast.sources.inputs import read_input, read_inputs


def _load_readings_and_log(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_inputs(spark, data_dir, "meter_readings", "prediction_log")


def _load_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return accuracy.pairs(*_load_readings_and_log(spark, data_dir))


def align_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each hourly actual to its most recently logged prediction."""
    residual = (col("y") - col("yhat")).alias("residual")
    return _load_pairs(spark, data_dir).select(
        "property_id", "ds", "origin", "y", "yhat", residual, "n_predictions"
    )


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each property's MAE, MSE, RMSE, MAPE and R-squared over its full prediction log."""
    return accuracy.errors_by_property(*_load_readings_and_log(spark, data_dir))


def daily_error_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days on which a seasonal naive (previous-day) forecast exceeds both error thresholds."""
    return accuracy.naive_breaches(
        actual_days(read_input(spark, data_dir, "meter_readings"))
    )


def accuracy_by_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics by horizon step across all forecasts."""
    return accuracy.errors_by_step(*_load_readings_and_log(spark, data_dir))


def accuracy_by_model_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's error while live, and whether it improved on the previous version."""
    models = read_input(spark, data_dir, "forecast_models")
    return accuracy.errors_by_model(_load_pairs(spark, data_dir), models)


def forecast_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each property's forecast skill against a 24-hour seasonal naive baseline."""
    return accuracy.skill(*_load_readings_and_log(spark, data_dir))


def rolling_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monitor's MAE and MAPE hourly, over the trailing 24 actual/forecast pairs."""
    return accuracy.rolling(_load_pairs(spark, data_dir))


def worst_properties_per_day(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """List the properties with the largest forecast error on each day."""
    return accuracy.worst_per_day(_load_pairs(spark, data_dir), places)


def outlook_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forecast and observed temperatures to assess optimistic bias in backtests."""
    temp_forecasts, readings = read_inputs(
        spark, data_dir, "temp_outlooks", "meter_readings"
    )
    return outlooks.errors_by_lead_time(temp_forecasts, readings)


def error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each property's median and tail absolute error, for tuning its error thresholds."""
    return accuracy.absolute_error_quantiles(_load_pairs(spark, data_dir))
