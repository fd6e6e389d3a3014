"""Temperature outlooks: the weather forecasts available at prediction time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by

from metercast.functions import clock, errors
from metercast.functions.numbers import ceil_div, finite, is_finite, aggregate_per_slot
from metercast.operators.days import (
    concat_adjacent_days,
    slice_hours,
    with_day_and_slot,
)
from metercast.operators.grid import fill_with_mean, regular_grid
from metercast.operators.joins import join_as_of_origin, skew_aware_join
from metercast.operators.readings import prune_to_event_range, identified
from metercast.settings import HORIZON

_ISSUE_KEY = ["property_id", "issued_at"]


def _deduplicate_outlooks(outlooks: DataFrame) -> DataFrame:
    return outlooks.groupBy(*_ISSUE_KEY, "ds").agg(
        F.max(finite("temp_outside")).alias("temp")
    )


def get_latest_issues(outlooks: DataFrame) -> DataFrame:
    """Return each property's latest issue and whether it has ``enough`` hours for a forecast."""
    latest_issues = outlooks.groupBy("property_id").agg(
        F.max("issued_at").alias("issued_at")
    )
    latest_rows = _deduplicate_outlooks(outlooks).join(
        latest_issues, _ISSUE_KEY, "left_semi"
    )
    hour_counts = latest_rows.groupBy("property_id").agg(count("temp").alias("n_hours"))
    return skew_aware_join(latest_rows, hour_counts, ["property_id"]).select(
        "property_id",
        "ds",
        "issued_at",
        "temp",
        "n_hours",
        (col("n_hours") >= HORIZON).alias("enough"),
    )


def with_outlook(origins: DataFrame, outlooks: DataFrame) -> DataFrame:
    """As-of join distinct (property, origin) rows to the latest issue and its next 24 ``temps``."""
    issue_days = (
        with_day_and_slot(outlooks, "ds")
        .where(clock.is_whole_hour("ds") & is_finite("temp_outside"))
        .groupBy(*_ISSUE_KEY, "day")
        .agg(
            aggregate_per_slot("max(if(slot = {slot}, temp_outside, null))").alias(
                "temp"
            )
        )
    )
    joined = join_as_of_origin(origins, outlooks, ["issued_at"])
    return (
        with_day_and_slot(joined, "origin")
        .unionByName(issue_days, allowMissingColumns=True)
        .withColumn("two_days", concat_adjacent_days("temp", _ISSUE_KEY, 0, 1))
        .where(col("origin").isNotNull())
        .select(
            *joined.columns,
            slice_hours("two_days", col("slot") + 1, HORIZON).alias("temps"),
        )
    )


def build_from_recorded(hourly: DataFrame) -> DataFrame:
    """Build a perfect-foresight outlook per forecast day from recorded values, for backtests."""
    keys = ["property_id", "origin"]
    recorded = hourly.select(
        "property_id", clock.forecast_day_start("ds").alias("origin"), "ds", "temp"
    )
    return fill_with_mean(regular_grid(recorded, keys), keys, ["temp"]).select(
        *keys,
        "ds",
        clock.hours_between("origin", "ds").cast("int").alias("step"),
        "temp",
        col("temp_filled").alias("filled"),
    )


def errors_by_lead_time(outlooks: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute outlook errors against recorded temperatures, by lead time rounded up to hours."""
    recorded = (
        identified(prune_to_event_range(readings, outlooks))
        .where(is_finite("temp_outside"))
        .groupBy("property_id", "ds")
        .agg(max_by("temp_outside", "seq").alias("recorded"))
    )
    forecasts = outlooks.where(
        is_finite("temp_outside") & (col("ds") > col("issued_at"))
    )
    lead_hours = ceil_div(
        clock.to_micros("ds") - clock.to_micros("issued_at"), clock.HOUR
    )
    return (
        _deduplicate_outlooks(forecasts)
        .join(recorded, ["property_id", "ds"])
        .groupBy(lead_hours.alias("lead_hours"))
        .agg(
            count("*").alias("n_pairs"),
            errors.mae("recorded", "temp").alias("mae"),
            errors.rmse("recorded", "temp").alias("rmse"),
            errors.bias("recorded", "temp").alias("bias"),
        )
    )
