"""The forecaster's features as DataFrames, for analysis and for training other models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_min,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    lit,
    nth_value,
    sequence,
    sort_array,
    unix_date,
)

from metercast.functions import clock
from metercast.functions.model import Holidays, fourier_terms
from metercast.operators.days import concat_adjacent_days, slice_hours, non_null_hours
from metercast.operators.grid import add_missing_steps
from metercast.session import spread
from metercast.settings import (
    HOLIDAY_COUNTRY,
    HORIZON,
    N_CHANGEPOINTS,
    N_LAGS,
    SEASONS,
    TEST_SIZE,
    VALID_SIZE,
)


def build_lag_samples(days: DataFrame) -> DataFrame:
    """Build one sample per hourly origin: the 24 ``lags`` up to it and 24 ``targets`` after it.

    The per-property windows run on packed daily rows, which are then repartitioned by property
    and day before being exploded into samples.
    """
    property_window = Window.partitionBy("property_id")
    slot = col("slot")
    hour = col("day") * 24 + slot
    sample = slice_hours("three_days", slot + 24 - (N_LAGS - 1), N_LAGS + HORIZON)
    windowed_days = add_missing_steps(days, ["property_id"], "day", ["y"]).select(
        "property_id",
        "day",
        concat_adjacent_days("y", ["property_id"], -1, 1).alias("three_days"),
        F.min(array_min(non_null_hours("y"))).over(property_window).alias("first_hour"),
        F.max(array_max(non_null_hours("y"))).over(property_window).alias("last_hour"),
    )
    return (
        spread(windowed_days, ["property_id", "day"])
        .withColumn("slot", explode(sequence(lit(0), lit(23))))
        .where(
            hour.between(col("first_hour") + (N_LAGS - 1), col("last_hour") - HORIZON)
        )
        .select(
            "property_id",
            clock.from_epoch_hour(hour).alias("origin"),
            F.slice(sample, 1, N_LAGS).alias("lags"),
            F.slice(sample, N_LAGS + 1, HORIZON).alias("targets"),
            # Actuals are never negative, so array_contains is null iff the sample contains a null.
            array_contains(sample, -1.0).isNotNull().alias("complete"),
        )
    )


def with_seasonal_terms(df: DataFrame, time_col: str = "ds") -> DataFrame:
    """Add the ``yearly``, ``weekly`` and ``daily`` Fourier terms of ``time_col`` as arrays."""
    terms = {
        s.name: _zero_snapped_array(fourier_terms("_micros", clock.HOUR, s), 1e-8)
        for s in SEASONS
    }
    return (
        df.withColumn("_micros", clock.to_micros(time_col))
        .withColumns(terms)
        .drop("_micros")
    )


def _zero_snapped_array(exprs: Sequence[str], tolerance: float) -> Column:
    """Build an array from SQL expressions, zeroing rounding errors within ``tolerance`` of 0."""
    snapped_exprs = (f"if(abs({expr}) <= {tolerance}D, 0D, {expr})" for expr in exprs)
    return F.expr(f"array({', '.join(snapped_exprs)})")


def with_holidays(
    df: DataFrame, calendar: DataFrame, country: str = HOLIDAY_COUNTRY
) -> DataFrame:
    """Add the sorted ``holidays`` that fall on the date of ``ds``, and an ``is_holiday`` flag."""
    holidays_by_date = (
        calendar.where(col("country") == country)
        .groupBy("holiday_date")
        .agg(sort_array(collect_set("holiday_name")).alias("names"))
    )
    return df.join(
        holidays_by_date, col("ds").cast("date") == col("holiday_date"), "left"
    ).select(
        *df.columns,
        coalesce("names", array().cast("array<string>")).alias("holidays"),
        col("names").isNotNull().alias("is_holiday"),
    )


def holiday_days(calendar: DataFrame, country: str = HOLIDAY_COUNTRY) -> Holidays:
    """Collect a country's holidays as epoch days, with at most one value per calendar row."""
    return Holidays(days_by_holiday(calendar, country))


def days_by_holiday(
    calendar: DataFrame, country: str = HOLIDAY_COUNTRY
) -> dict[str, list[int]]:
    """Map each of a country's holiday names to its epoch days, ordered by name."""
    grouped_by_name = (
        calendar.where(col("country") == country).coalesce(1).groupBy("holiday_name")
    )
    epoch_days = sort_array(collect_set(unix_date("holiday_date")))
    return dict(sorted(grouped_by_name.agg(epoch_days).collect()))


def trend_terms(
    actuals: DataFrame,
    n_changepoints: int = N_CHANGEPOINTS,
    holdout_size: int = TEST_SIZE + VALID_SIZE,
) -> DataFrame:
    """Compute time ``t``, scaled to 0..1 over a property's training set, and changepoint hinges."""
    full_window = (
        Window.partitionBy("property_id")
        .orderBy(desc("hour"))
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    start, end = col("start"), col("end")
    hinges = [
        f"greatest(t - {j + 1} / {n_changepoints + 1}, 0D)"
        for j in range(n_changepoints)
    ]
    return (
        actuals.withColumn("hour", clock.to_epoch_hour("ds"))
        .withColumns(
            {
                "start": F.min("hour").over(full_window),
                "end": nth_value("hour", holdout_size + 1).over(full_window),
            }
        )
        .where(end > start)
        .withColumn("t", (col("hour") - start) / (end - start))
        .select(
            "property_id", "ds", "t", _zero_snapped_array(hinges, 1e-12).alias("hinges")
        )
    )
