"""Walk-forward evaluation of retraining policies.

The decision to refit can depend on the previous fit's errors, so each property is processed
sequentially and properties run in parallel. A refit updates the Gram matrix incrementally with
only the new hours, which keeps the backtest linear in the length of the history.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    row_number,
    try_divide,
)

from metercast.functions.clock import HOUR
from metercast.functions.errors import horizon_errors
from metercast.operators.arrow_output import arrow_schema, to_table
from metercast.operators.ridge import (
    STEPS,
    Design,
    Measure,
    build_calendar_features,
    mean_errors,
)
from metercast.operators.training import DEFAULT_PENALTY
from metercast.settings import DAY_START_HOUR, DEFAULT_RULE, HORIZON, RetrainRule


@dataclass(frozen=True)
class BacktestSchedule:
    """Forecast origins at a fixed stride, starting at the first 15:00 after the warm-up period."""

    warm_up_hours: int = 336
    stride_hours: int = 24

    def origins(self, hours: np.ndarray) -> np.ndarray:
        """Return the forecast origins for ``hours``, stopping a full horizon before the end."""
        if not len(hours):
            return hours
        earliest = hours[0] + self.warm_up_hours
        first_origin = earliest + (DAY_START_HOUR - earliest) % 24
        return np.arange(first_origin, hours[-1] - HORIZON + 1, self.stride_hours)


DAILY_SCHEDULE = BacktestSchedule()

# Each policy decides whether to refit at an origin, given the model's age in hours and whether
# the previous forecast breached the retrain rule.
RETRAIN_POLICIES: dict[str, Callable[[int, bool], bool]] = {
    "never": lambda age, breached: False,
    "weekly": lambda age, breached: age >= 7 * 24,
    "on_error": lambda age, breached: breached,
}

_FORECAST_SCHEMA = (
    "property_id bigint, policy string, origin timestamp_ntz, fitted_at timestamp_ntz, "
    "y array<double>, yhat array<double>, fired boolean"
)


def walk_forward(
    days: DataFrame,
    holidays: Sequence[int],
    policies: Sequence[str] = tuple(RETRAIN_POLICIES),
    rule: RetrainRule = DEFAULT_RULE,
    schedule: BacktestSchedule = DAILY_SCHEDULE,
    penalty: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Compute a forecast and its error metrics for each property, policy and scheduled origin.

    Observed temperatures replace the weather forecast, so the errors are somewhat optimistic.
    """
    schema = arrow_schema(_FORECAST_SCHEMA)
    refit_rules = {policy: RETRAIN_POLICIES[policy] for policy in policies}

    def backtest_property(series: pa.Table) -> pa.Table:
        y = Measure.from_days(series, "y")
        temp = Measure.from_days(series, "temp")
        origins = schedule.origins(y.hours)
        if not len(origins):
            return schema.empty_table()
        design = Design(y, temp, holidays)
        target_hours = origins[:, None] + STEPS
        calendar = build_calendar_features(
            target_hours, temp.filled(target_hours), y.hours[0], holidays
        )
        lags = [y.lags(origin) for origin in origins]
        actuals = y.exact(target_hours)
        n_train = np.searchsorted(y.hours, origins, side="right")

        def iter_forecasts(should_refit):
            fitted_at, breached = None, False
            for i, origin in enumerate(origins):
                if fitted_at is None or should_refit(origin - fitted_at, breached):
                    (weights,), fitted_at = design.fit([penalty], n_train[i]), origin
                yhat = weights.forecast(calendar[i], lags[i])
                breached = rule.breached(*mean_errors(actuals[i], yhat))
                yield fitted_at * HOUR, yhat, breached

        shared_cols = {
            "property_id": series["property_id"][0].as_py(),
            "origin": origins * HOUR,
            "y": actuals,
        }
        tables = []
        for policy, should_refit in refit_rules.items():
            fitted_at, yhat, breached = zip(*iter_forecasts(should_refit), strict=True)
            policy_cols = {
                "policy": policy,
                "fitted_at": fitted_at,
                "yhat": yhat,
                "fired": breached,
            }
            tables.append(to_table(schema, len(origins), shared_cols | policy_cols))
        return pa.concat_tables(tables)

    metrics = horizon_errors("y", "yhat")
    return (
        days.groupBy("property_id")
        .applyInArrow(backtest_property, _FORECAST_SCHEMA)
        .withColumns(
            {"n_pairs": metrics["n"], "mae": metrics["mae"], "mape": metrics["mape"]}
        )
    )


def compare_policies(forecasts: DataFrame) -> DataFrame:
    """Aggregate :func:`walk_forward` by property and policy, and flag each property's ``best``."""

    def weighted_mean(metric):
        return try_divide(F.sum(col(metric) * col("n_pairs")), F.sum("n_pairs"))

    ranking = Window.partitionBy("property_id").orderBy(
        asc_nulls_last("mae"), "n_fits", "policy"
    )
    return (
        forecasts.groupBy("property_id", "policy")
        .agg(
            count("*").alias("n_origins"),
            F.sum("n_pairs").alias("n_pairs"),
            count_if(col("fitted_at") == col("origin")).alias("n_fits"),
            weighted_mean("mae").alias("mae"),
            weighted_mean("mape").alias("mape"),
        )
        .withColumn("best", row_number().over(ranking) == 1)
    )
