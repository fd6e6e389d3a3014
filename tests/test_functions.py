"""Test column expressions against hand-computed values."""

import json
import math
from datetime import datetime

import pytest
from pyspark.sql.functions import col, expr, lit

from metercast.functions import clock, errors, payloads
from metercast.functions.delimited import split_fields
from metercast.functions.model import interpolate
from metercast.functions.numbers import (
    ceil_div,
    floor_div,
    floor_non_positive,
    threshold_band,
)
from metercast.functions.statistics import kolmogorov_p_value
from metercast.sources.literals import literal_frame


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, data_type, values):
        df = literal_frame(spark, [(value,) for value in values], f"x {data_type}")
        return [row[0] for row in df.select(expression(col("x"))).collect()]

    return evaluate_expression


def test_floor_replaces_only_non_positive_values(evaluate):
    values = [-1.0, 0.0, 1e-7, 0.5, None]
    floored = evaluate(lambda x: floor_non_positive(x, 1e-5), "double", values)
    assert floored == [1e-5, 1e-5, 1e-7, 0.5, None]


def test_integer_division_is_exact_for_positive_and_negative_values(evaluate):
    numbers = [-8, -7, -1, 0, 1, 7, 2**62 + 1]
    assert evaluate(lambda x: floor_div(x, 7), "long", numbers) == [
        n // 7 for n in numbers
    ]
    assert evaluate(lambda x: ceil_div(x, 7), "long", numbers) == [
        -(-n // 7) for n in numbers
    ]


def test_threshold_band_lower_bound_is_inclusive(evaluate):
    def to_band(x):
        return threshold_band(x, "green", [(65, "orange"), (90, "red")])

    assert evaluate(to_band, "double", [64.9, 65.0, 90.0, None]) == [
        "green",
        "orange",
        "red",
        None,
    ]


def test_timestamp_in_dst_gap_is_not_shifted(evaluate):
    dst_gap_times = ["2024-03-31 03:30:00.5"]
    floored = evaluate(
        lambda x: clock.floor_time(x, clock.HOUR), "timestamp_ntz", dst_gap_times
    )
    assert floored == [datetime(2024, 3, 31, 3)]
    assert evaluate(clock.iso_seconds, "timestamp_ntz", dst_gap_times) == [
        "2024-03-31T03:30:00"
    ]


def test_forecast_day_excludes_start_and_includes_end(evaluate):
    times = ["1969-12-31 15:00:00", "1969-12-31 15:00:00.000001"]
    starts = evaluate(clock.forecast_day_start, "timestamp_ntz", times)
    assert starts == [datetime(1969, 12, 30, 15), datetime(1969, 12, 31, 15)]


@pytest.mark.parametrize(("closed", "at_start"), [("right", False), ("both", True)])
def test_time_range_is_half_open_or_closed(evaluate, closed, at_start):
    in_range = evaluate(
        lambda x: clock.in_time_range(x, lit(1), lit(2), closed), "int", [1, 2, 3]
    )
    assert in_range == [at_start, True, False]


def test_error_metrics_skip_pairs_with_nulls(spark):
    rows = [(1.0, 2.0), (2.0, 2.0), (4.0, 2.0), (9.0, None), (None, 9.0)]
    metrics = [
        errors.pair_count,
        errors.mae,
        errors.mse,
        errors.mape,
        errors.rmse,
        errors.r2,
    ]
    result = literal_frame(spark, rows, "y double, yhat double").agg(
        *(m() for m in metrics)
    )
    assert list(result.first()) == pytest.approx(
        [3, 1, 5 / 3, 50, math.sqrt(5 / 3), -1 / 14]
    )


def test_interpolation_fills_interior_gaps_only(spark):
    values = expr("array(null, 1D, null, null, 4D, null)")
    assert spark.range(1).select(interpolate(values)).first()[0] == [
        None,
        1,
        2,
        3,
        4,
        None,
    ]


def test_from_date_parses_plain_and_double_encoded_json(evaluate):
    plain = json.dumps({"from_date": "2019-04-29T15:00:00"})
    double_encoded = json.dumps(json.dumps({"from_date": "2019-04-29 15:00:00"}))
    raw_payloads = [plain, double_encoded, json.dumps(double_encoded), plain + "}"]
    parsed = evaluate(payloads.from_date, "string", raw_payloads)
    assert parsed == [datetime(2019, 4, 29, 15)] * 2 + [None] * 2


@pytest.mark.parametrize("separator", [",", "|", "\t", "^"])
def test_split_fields_preserves_quoted_separators(evaluate, separator):
    line = 'a,"b,""c""",,""'.replace(",", separator)
    (fields,) = evaluate(lambda x: split_fields(x, separator), "string", [line])
    assert fields == ["a", f'b{separator}"c"', "", ""]


def test_kolmogorov_p_value_matches_series_expansion(evaluate):
    points = [1e-6, 0.01, 0.3, 0.999, 1.0, 1.8444, 13.0]
    expected = [
        2
        * math.fsum((-1) ** (j - 1) * math.exp(-2 * j * j * x) for j in range(1, 9999))
        for x in points
    ]
    actual = evaluate(kolmogorov_p_value, "double", [*points, 0.0, 15.0])
    assert actual == pytest.approx([*expected, 1.0, 0.0], rel=1e-12, abs=0)
