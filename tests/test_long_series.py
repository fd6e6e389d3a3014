"""Test that series aggregated by hour or partitioned into blocks match the reference SQL."""

import random
from datetime import datetime, timedelta

import pytest

from metercast.operators import grid, monitor
from metercast.plans import monitoring, monitoring_sql, series, series_sql
from metercast.sources.inputs import read_input
from tests.compare import assert_same_rows, column_values, run_sql
from tests.tables import INF, NAN, START, add_files, forecast, hour, reading

# Offset in hours from START to the next 4,096-hour block boundary.
BOUNDARY_HOUR = -((START - datetime(1970, 1, 1)) // timedelta(hours=1)) % 4096


@pytest.fixture
def busy_log(spark, data):
    """Write four days of readings and, every 15 minutes, a forecast that is 50% too high."""
    log = [
        row | {"origin": hour(h + offset + quarter / 4)}
        for property_id, offset in ((1, 0), (2, 0.125))
        for h in range(80)
        for quarter in range(4)
        for row in forecast(h, 1.5, property_id)
    ]
    readings = [
        reading(h, 1.0, property_id) for property_id in (1, 2) for h in range(97)
    ]
    return add_files(data, meter_readings=readings, prediction_log=log)


def test_origins_in_same_hour_share_one_outcome(spark, busy_log):
    tables = (
        read_input(spark, busy_log, name)
        for name in ("meter_readings", "prediction_log")
    )
    outcomes = monitor.forecast_outcomes(*tables).where("property_id = 1")
    assert column_values(outcomes, "n_origins", by="origin") == [4] * 72 + [1]


def test_only_first_origin_per_hour_triggers_retraining(spark, busy_log):
    history = monitoring.retrain_history(spark, busy_log).toArrow()
    trigger_origins = column_values(
        history.filter(history["fired"]), "origin", by="origin"
    )
    assert trigger_origins == [
        hour(h + offset) for h in (1, 25, 49) for offset in (0, 0.125)
    ]
    assert_same_rows(history, run_sql(busy_log, monitoring_sql.RETRAIN_HISTORY))


def test_limit_sweep_counts_all_origins_in_each_hour(spark, busy_log):
    sweep_df = monitoring.retrain_limit_sweep(spark, busy_log)
    assert_same_rows(sweep_df, run_sql(busy_log, monitoring_sql.RETRAIN_LIMIT_SWEEP))
    lenient = monitoring.retrain_limit_sweep(spark, busy_log, [9], [99]).toArrow()
    assert (
        column_values(lenient, "n_origins"),
        column_values(lenient, "n_judged"),
    ) == ([577], [569])


def test_imputation_uses_full_gap_length_across_block_boundary(spark, data):
    gaps = [
        (size, n_before)
        for size in (10, 11, 30, 31)
        for n_before in (0, 1, size - 1, size)
    ]
    rows = [
        reading(BOUNDARY_HOUR + h, 50.0 + h * h % 7, property_id)
        for property_id, (size, n_before) in enumerate(gaps)
        for h in range(-50, 50)
        if not -n_before <= h < size - n_before
    ]
    add_files(data, meter_readings=[*rows, reading(BOUNDARY_HOUR + 9000, 1.0, 0)])
    assert_same_rows(
        series.impute_gaps(spark, data), run_sql(data, series_sql.IMPUTE_GAPS)
    )


def test_imputation_and_grid_generation_share_one_shuffle(spark, awkward):
    plan = (
        series.impute_gaps(spark, awkward)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    (shuffle,) = [
        line for line in plan.splitlines() if "Exchange" in line and "_block" in line
    ]
    assert "REPARTITION_BY_NUM" in shuffle
    assert "DESC" not in plan


def test_block_imputation_matches_plain_grid_on_edge_case_readings(spark, data):
    rng = random.Random(0)
    hours = [BOUNDARY_HOUR - 100]
    while hours[-1] < BOUNDARY_HOUR + 8300:
        hours.append(hours[-1] + rng.choice([0, 0, 1, 1, 1, 1, 2, 11, 12, 31, 32]))

    def random_value():
        return (
            rng.uniform(-1, 9) if rng.random() < 0.8 else rng.choice([None, NAN, INF])
        )

    rows = [reading(h, random_value(), temp=random_value()) for h in hours]
    # These series end or begin in the overlap margin of a block that contains none of their hours.
    rows += [
        reading(BOUNDARY_HOUR - 1, 1.0, 2),
        reading(BOUNDARY_HOUR, None, 3, None),
        reading(BOUNDARY_HOUR + 5, None, 3),
    ]
    rows += [
        reading(BOUNDARY_HOUR, 1.0, None),
        reading(BOUNDARY_HOUR + 0.5, 1.0),
        rows[0] | {"reading_time": None},
    ]
    add_files(data, meter_readings=rows)
    expected = run_sql(data, series_sql.IMPUTE_GAPS)
    assert_same_rows(series.impute_gaps(spark, data), expected)
    grid_df = series.hourly_grid(spark, data).drop("n_rows")
    assert_same_rows(grid.impute(grid_df, ["y", "temp"]), expected)


def test_imputation_returns_no_rows_for_empty_input(spark, empty):
    assert series.impute_gaps(spark, empty).collect() == []
