"""Reports that profile the readings and transform them into hourly series and model features."""

from pyspark.sql import DataFrame, SparkSession

from metercast.functions.clock import forecast_day_start
from metercast.operators import features, grid, outlooks, readings
from metercast.operators.days import actual_days
from metercast.sources.inputs import read_input

_MEASURES = ["y", "temp"]


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "meter_readings")


def reading_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates, conflicts, invalid values, delays and gaps per property before training."""
    return readings.quality_report(_load_readings(spark, data_dir))


def daily_reading_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and sum each property's readings in daily windows from 15:00 to 15:00."""
    return readings.daily_slices(_load_readings(spark, data_dir))


def hourly_grid(
    spark: SparkSession, data_dir: str, on_conflict: str = "last"
) -> DataFrame:
    """Resample readings to one row per property and hour, with nulls for missing hours.

    ``on_conflict`` sets how conflicting values for an hour are handled: ``last`` keeps the last
    value, ``mean`` averages them and ``error`` fails.
    """
    hourly = readings.hourly_values(_load_readings(spark, data_dir), on_conflict)
    return grid.regular_grid_in_blocks(hourly).fillna(0, ["n_rows"])


def fill_gaps_with_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the hourly grid's gaps with the mean of the same property and forecast day."""
    grid_df = hourly_grid(spark, data_dir).select(
        "property_id", "ds", forecast_day_start("ds").alias("day_start"), *_MEASURES
    )
    return grid.fill_with_mean(grid_df, ["property_id", "day_start"], _MEASURES)


def impute_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the hourly grid: interpolate short gaps, smooth medium gaps, leave long gaps null."""
    hourly = readings.hourly_values(_load_readings(spark, data_dir)).drop("n_rows")
    blocks = grid.regular_grid_in_blocks(hourly, overlap=grid.MAX_GAP)
    return grid.impute(blocks, _MEASURES, in_blocks=True)


def lag_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a training sample of 24 lags and 24 targets for every hourly forecast origin."""
    return features.build_lag_samples(actual_days(_load_readings(spark, data_dir)))


def seasonal_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly, weekly and daily Fourier terms at each property's reading timestamps."""
    timestamps = (
        readings.identified(_load_readings(spark, data_dir))
        .select("property_id", "ds")
        .distinct()
    )
    return features.with_seasonal_terms(timestamps)


def holiday_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate each reading with the public holidays on its date."""
    readings_df = _load_readings(spark, data_dir).selectExpr(
        "seq", "property_id", "reading_time AS ds"
    )
    return features.with_holidays(
        readings_df, read_input(spark, data_dir, "holiday_calendar")
    )


def trend_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the terms of a piecewise-linear trend, scaled to each property's training period."""
    return features.trend_terms(readings.actuals(_load_readings(spark, data_dir)))


def outlook_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily temperature outlooks for backtesting from subsequently observed temperatures."""
    return outlooks.build_from_recorded(
        readings.hourly_values(_load_readings(spark, data_dir))
    )
