"""Changepoints and holiday weights are not recomputed for every forecast step."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, monotonically_increasing_id, raise_error, when

from metercast.functions.model import Holidays, detail_terms


def limit_evaluations(monkeypatch, function_name: str, max_evaluations: int) -> None:
    """Patch a Spark function to raise if a task evaluates it more than ``max_evaluations`` times."""
    original_function = getattr(F, function_name)

    def call_with_limit(*args):
        within_limit = monotonically_increasing_id() < max_evaluations
        return when(within_limit, original_function(*args)).otherwise(
            raise_error(lit(function_name))
        )

    monkeypatch.setattr(F, function_name, call_with_limit)


def test_skips_past_changepoints_and_looks_up_holidays_per_day(spark, monkeypatch):
    changepoints_sql = ", ".join(
        f"TIMESTAMP_NTZ '1970-01-0{day} 00:00:00'" for day in (1, 2, 3, 4)
    )
    input_df = spark.range(1, numPartitions=1).selectExpr(
        "TIMESTAMP_NTZ '1970-01-03 15:00:00' AS origin",
        f"array({changepoints_sql}) AS changepoints",
        "array(1D, 2D, 3D, 24D) AS slope_changes",
        "array('feast', 'unknown') AS holiday_names",
        "array(3D, 7D) AS holiday_weights",
        "1D AS holiday_weight",
    )
    limit_evaluations(monkeypatch, "greatest", 24)
    limit_evaluations(monkeypatch, "array_contains", 4)
    trend, holiday = input_df.select(
        *detail_terms(Holidays({"feast": [3]})).values()
    ).first()
    assert trend == pytest.approx([max(9 - step, 0) for step in range(1, 25)])
    assert holiday == [0.0] * 8 + [2.0] * 16
