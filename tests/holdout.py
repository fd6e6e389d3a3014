"""Helpers for validating forecasts against actuals computed in plain Python."""

import math
from datetime import datetime, timedelta
from statistics import fmean

from tests.compare import close


def actuals_by_property(readings: list[dict]) -> dict[int, dict[datetime, float]]:
    """Return each property's latest valid actual per hour, in time order."""
    latest = {}
    for row in sorted(readings, key=lambda row: row["seq"]):
        property_id, time, value = (
            row["property_id"],
            row["reading_time"],
            row["consumption"],
        )
        if None not in (property_id, time, value) and math.isfinite(value):
            if time == time.replace(minute=0, second=0, microsecond=0):
                latest.setdefault(property_id, {})[time] = value if value > 0 else 1e-5
    return {
        property_id: dict(sorted(values.items()))
        for property_id, values in latest.items()
    }


def compute_errors(actuals: dict, origin: datetime, yhat: list[float]) -> tuple:
    """Return a forecast's matched pair count, MAE and MAPE."""
    hours = [origin + timedelta(hours=step) for step in range(1, 25)]
    pairs = [
        (actuals[ds], value)
        for ds, value in zip(hours, yhat, strict=True)
        if ds in actuals
    ]
    if not pairs:
        return 0, None, None
    mae = fmean(abs(y - value) for y, value in pairs)
    return len(pairs), mae, 100 * fmean(abs(y - value) / y for y, value in pairs)


def assert_valid_forecast(
    actuals: dict, origin: datetime, yhat: list[float], *reported_metrics
) -> None:
    """Assert that the forecast has 24 positive values and its reported count and errors are correct."""
    assert all(0 < value < math.inf for value in yhat)
    assert close(reported_metrics, compute_errors(actuals, origin, yhat))


def assert_valid_run(actuals: dict, run: dict, origin_col: str = "origin") -> None:
    """Assert that a training run split the actuals correctly and was tested on the most recent ones."""
    assert run["n_train"] == max(len(actuals) - 72, 0)
    results = [run[name] for name in (origin_col, "yhat", "n_test", "mae", "mape")]
    if run["n_train"] < 48:
        assert results == [None] * 5 and run["model_version"] is None
    else:
        assert run[origin_col] == list(actuals)[-25]
        assert_valid_forecast(actuals, *results)


def latest_model_versions(models: list[dict]) -> dict[int, int]:
    """Return the highest model version for each property."""
    return dict(sorted((row["property_id"], row["model_version"]) for row in models))
