"""Forecast model terms: trend, three seasonalities, holiday, weather and lagged consumption."""

import json
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_max,
    array_min,
    coalesce,
    col,
    expr,
    from_json,
    get,
    greatest,
    lit,
    sequence,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from metercast.functions import clock
from metercast.functions.numbers import array_sum, is_finite
from metercast.settings import HORIZON, N_LAGS, SEASONS, Seasonality


class Holidays(list[int]):
    """Public holidays as sorted epoch days. ``by_name`` maps each holiday name to its days."""

    def __init__(self, by_name: Mapping[str, Sequence[int]]):
        super().__init__(sorted(set().union(*by_name.values())))
        self.by_name = by_name


def fourier_terms(time: str, units_per_hour: int, season: Seasonality) -> list[str]:
    """Build SQL expressions for the sine, then the cosine, of each harmonic of a seasonality.

    ``time`` is measured since the epoch, at a resolution of ``units_per_hour``. It is first reduced
    modulo the period in integer arithmetic, so later dates don't lose precision.
    """
    period = season.period_hours * units_per_hour
    return [
        f"{trig_fn}(pmod({time}, {period}L) * {2 * math.pi * k / period}D)"
        for k in range(1, season.order + 1)
        for trig_fn in ("sin", "cos")
    ]


def _weighted_sum(weights: str, values: Sequence[str]) -> str:
    """Build an unrolled SQL dot product, several times faster than a lambda per element."""
    return " + ".join(
        f"get({weights}, {i}) * {value}" for i, value in enumerate(values)
    )


def lag_terms() -> Column:
    """Compute the autoregressive term for each forecast step.

    ``lags`` holds the 24 hours up to the forecast origin, oldest first.
    """
    newest_first = [f"get(lags, {i})" for i in reversed(range(N_LAGS))]
    return expr(
        f"transform(lag_weights, weights -> {_weighted_sum('weights', newest_first)})"
    )


def calendar_terms(holidays: Sequence[int]) -> dict[str, Column]:
    """Compute the six non-lag forecast terms for an epoch ``hour``, ``step`` hours ahead.

    Besides the model weights, each row must contain ``age_hours`` (from the end of training to the
    origin) and ``temps`` (for the 24 hours after the origin). ``holidays`` are epoch days.
    """
    holiday_list = ", ".join(map(str, holidays)) or "NULL"
    terms = {
        "trend": "base_level + trend_slope * ((age_hours + step) / 24)",
        **{
            s.name: _weighted_sum(f"{s.name}_weights", fourier_terms("hour", 1, s))
            for s in SEASONS
        },
        "holiday": f"if(floor(hour / 24) IN ({holiday_list}), holiday_weight, 0D)",
        "weather": "temp_weight * get(temps, step - 1)",
    }
    return {name: expr(term) for name, term in terms.items()}


def detail_terms(holidays: Holidays) -> dict[str, Column]:
    """Compute adjustments to the trend and holiday terms for each step after ``origin``.

    ``trend_slope`` is the final slope, so each of the ``slope_changes`` is multiplied by the days
    remaining until its changepoint. A holiday adds the difference between its own weight and
    ``holiday_weight``; holidays unknown to the model add nothing. Both arrays are null for a model
    without changepoint and per-holiday details.
    """
    days_by_name = from_json(
        lit(json.dumps(holidays.by_name)), "map<string, array<int>>"
    )

    def to_changepoint(time: Column, slope_change: Column) -> Column:
        micros_ahead = clock.to_micros(time) - clock.to_micros("origin")
        return struct(micros_ahead.alias("ahead"), slope_change.alias("change"))

    def is_active(changepoint: Column) -> Column:
        return (changepoint["ahead"] > 0) | ~is_finite(
            changepoint["change"]
        ).eqNullSafe(True)

    def trend_by_step(changepoints: Column) -> Column:
        def delta(changepoint: Column, step: Column) -> Column:
            hours_left = (changepoint["ahead"] - step * clock.HOUR) / clock.HOUR
            return changepoint["change"] * greatest(hours_left, lit(0.0)) / 24

        steps = sequence(lit(1), lit(HORIZON))
        return transform(
            steps, lambda n: array_sum(transform(changepoints, lambda c: delta(c, n)))
        )

    def holiday_delta(day: Column) -> Column:
        def weight_delta(name: Column, weight: Column) -> Column:
            is_holiday = array_contains(try_element_at(days_by_name, name), day)
            return when(is_holiday, weight - col("holiday_weight")).otherwise(0.0)

        return array_sum(zip_with("holiday_names", "holiday_weights", weight_delta))

    def holiday_by_step(daily_deltas: Column) -> Column:
        hours = sequence(F.hour("origin") + 1, F.hour("origin") + HORIZON)
        return transform(hours, lambda hour: get(daily_deltas, (hour / 24).cast("int")))

    # Wrap values shared by all steps in single-element arrays so they are evaluated only once:
    # the active changepoints, and the holiday adjustment for each day in the horizon.
    active = array(
        F.filter(zip_with("changepoints", "slope_changes", to_changepoint), is_active)
    )
    start = clock.to_epoch_day("origin")
    daily = array(
        transform(sequence(start, start + math.ceil(HORIZON / 24)), holiday_delta)
    )
    trend = transform(active, trend_by_step)[0]
    holiday = transform(daily, holiday_by_step)[0]
    return {
        "trend": when(col("changepoints").isNotNull(), trend),
        "holiday": when(col("holiday_names").isNotNull(), holiday),
    }


def interpolate(values: Column) -> Column:
    """Fill an array's interior nulls by linear interpolation."""
    valid_indices = array_compact(
        transform(values, lambda x, i: when(x.isNotNull(), i))
    )

    def interpolate_at(i):
        left = array_max(F.filter(valid_indices, lambda position: position < i))
        right = array_min(F.filter(valid_indices, lambda position: position > i))
        start = get(values, left)
        end = get(values, right)
        return start + (end - start) * (i - left) / (right - left)

    return transform(values, lambda x, i: coalesce(x, interpolate_at(i)))
