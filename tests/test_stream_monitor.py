"""Tests that monitoring, retraining and the continuous loop are independent of input batching."""

from itertools import groupby
from operator import itemgetter

import pytest

from metercast.operators.versions import reading_versions
from metercast.plans.dashboards import forecast_health_dashboard
from metercast.sources.inputs import read_input
from metercast.stores.workspace import Workspace
from metercast.streaming import forecasts_sql, monitor, monitor_sql
from metercast.streaming.forecasts import stream_serve_forecasts
from metercast.streaming.loop import continuous_retraining_loop
from tests.compare import assert_same_rows, column_values, to_records, run_sql
from tests.holdout import actuals_by_property, assert_valid_run, latest_model_versions
from tests.tables import (
    add_files,
    forecast,
    hour,
    load,
    model,
    outlook,
    reading,
    request,
)
from tests.test_streams import split_into_batches

ARRIVAL_TIME_COLUMNS = {"meter_readings": "appended_at", "prediction_log": "origin"}


def measured(hours, consumption=1.0, **kwargs):
    return [
        reading(h, consumption, **kwargs) | {"seq": kwargs.get("arrives", h)}
        for h in hours
    ]


def pairs_by_origin(decisions):
    return {row["origin"]: row["n_pairs"] for row in to_records(decisions)}


def test_decision_is_unaffected_by_mid_arrival_restart_or_future_dated_reading(
    spark, data, out
):
    day_readings = measured(range(1, 25), arrives=26)
    future_reading = reading(9000, 1.0, property_id=2, arrives=26)
    log = forecast(0, 2.0) + forecast(24, 2.0)
    add_files(
        data, prediction_log=log, meter_readings=[*day_readings[10:], future_reading]
    )
    assert to_records(monitor.stream_monitor(spark, data, out)) == []
    add_files(
        data,
        meter_readings=[*day_readings[:10], reading(0, 1.0, property_id=2, arrives=27)],
    )
    (decision,) = to_records(monitor.stream_monitor(spark, data, out))
    assert (decision["judged_at"], decision["n_pairs"]) == (hour(26), 23)


def test_accepts_readings_before_predictions_and_reports_late_forecasts(
    spark, data, out
):
    add_files(data, meter_readings=measured(range(1, 1000)))
    assert to_records(monitor.stream_monitor(spark, data, out)) == []
    add_files(
        data, prediction_log=forecast(0, 1.0) + forecast(24, 1.0, steps=range(1, 10))
    )
    assert pairs_by_origin(monitor.stream_monitor(spark, data, out)) == {hour(0): 23}
    late_predictions = forecast(-24, 1.0) + forecast(0, 1.0)
    add_files(
        data, prediction_log=late_predictions + forecast(24, 1.0, steps=range(10, 25))
    )
    decisions = monitor.stream_monitor(spark, data, out, complete=True)
    assert pairs_by_origin(decisions) == {hour(0): 23, hour(24): 47}
    assert to_records(monitor.late_forecasts(spark, out)) == [
        {"property_id": 1, "origin": hour(-24)}
    ]


def test_evaluates_served_forecasts_and_publishes_gauges_to_dashboard(spark, data, out):
    add_files(
        data,
        forecast_models=[model(1, base_level=1.0)],
        temp_outlooks=outlook(0) + outlook(24),
        meter_readings=measured(range(-30, 49), 2.0),
        forecast_requests=[request(1, 0), request(2, 24)],
    )
    stream_serve_forecasts(spark, data, out)
    decisions = monitor.stream_monitor(spark, data, out, complete=True)
    assert column_values(decisions, "fired", by="origin") == [False, True]
    panels = to_records(
        forecast_health_dashboard(spark, data, out).where("instance = '1'")
    )
    metrics = {
        row["tick"]: itemgetter("mae", "mape", "retrains", "mae_band")(row)
        for row in panels
    }
    assert metrics[hour(24)] == (0, 0, 0, "green")
    assert metrics[hour(48)] == (1, 50, 1, "red")


def test_monitor_and_retraining_ignore_batching(
    spark, awkward, data, out, crash_before
):
    add_files(data, forecast_models=load(awkward, "forecast_models"))
    first, second, last = split_into_batches(awkward, ARRIVAL_TIME_COLUMNS, (0.8, 0.9))
    with crash_before("live_models"):
        monitor.stream_retrain(spark, add_files(data, **first), out)
    monitor.stream_monitor(spark, add_files(data, **second), out)
    runs = to_records(
        monitor.stream_retrain(spark, add_files(data, **last), out, complete=True)
    )

    expected = run_sql(awkward, monitor_sql.STREAM_MONITOR)
    assert_same_rows(monitor.stream_monitor(spark, data, out), expected)
    run_key = itemgetter("property_id", "until_time", "judged_at")
    runs.sort(key=run_key)
    assert list(map(run_key, runs)) == sorted(
        run_key(row) for row in to_records(expected) if row["fired"]
    )

    readings = to_records(load(awkward, "meter_readings"))
    for run in runs:
        actuals = actuals_by_property(
            [row for row in readings if row["appended_at"] <= run["judged_at"]]
        )
        assert_valid_run(actuals[run["property_id"]], run, "test_origin")
    initial_versions = latest_model_versions(
        to_records(load(awkward, "forecast_models"))
    )
    live_versions = latest_model_versions(
        to_records(Workspace(spark, data, out).models.live.read())
    )
    for property_id, group in groupby(
        [run for run in runs if run["yhat"]], itemgetter("property_id")
    ):
        versions = [run["model_version"] for run in group]
        assert versions == list(
            range(
                initial_versions.get(property_id, 0) + 1, live_versions[property_id] + 1
            )
        )


def test_history_is_deduplicated_across_triggers_and_resent_readings(spark, data):
    resent = [reading(0, 1.0 + n, arrives=n / 100) for n in range(1, 500)]
    log = [row for day in range(1, 21) for row in forecast(24 * day, 1.0, steps=[1])]
    add_files(data, meter_readings=measured(range(1, 481)) + resent, prediction_log=log)
    readings_df, cutoffs_df = (
        read_input(spark, data, name) for name in ARRIVAL_TIME_COLUMNS
    )
    assert reading_versions(readings_df, cutoffs_df, "origin").count() == 481


def make_daily_batches():
    """Yield input batches with one missing hour per day, a level shift and very late corrections."""
    yield {
        "holiday_calendar": [],
        "forecast_models": [model(1, base_level=1.0)],
        "monitor_cursors": [{"property_id": 1, "cursor_time": hour(-12)}],
        "temp_outlooks": [
            row for issued in range(-24, 121, 24) for row in outlook(issued)
        ],
        "meter_readings": measured([h for h in range(-200, 1) if h % 24 != 5], 2.0),
        "forecast_requests": [request(0, -24), request(1, 0)],
    }
    for days in ([1], [2, 3], [4]):
        readings = [
            reading(h, 5.0 if day > 2 else 2.0, arrives=24 * day + 2) | {"seq": h}
            for day in days
            for h in range(24 * day - 23, 24 * day + 1)
            if h % 24 != 5
        ]
        readings += measured(range(-200, 97), 9.0, arrives=5000) if 4 in days else []
        requests = [request(day + 1, 24 * day) for day in days]
        yield {"meter_readings": readings, "forecast_requests": requests}


def test_backfill_and_incremental_runs_publish_same_models(
    spark, tmp_path, out, crash_before
):
    data = str(tmp_path / "data")
    backfill_out = str(tmp_path / "backlog")
    for batch_index, batch in enumerate(make_daily_batches()):
        add_files(data, **batch)
        if batch_index == 2:
            with crash_before("live_models"):
                continuous_retraining_loop(spark, data, out)
        else:
            result = continuous_retraining_loop(
                spark, data, out, complete=batch_index == 3
            ).toArrow()
            assert len(result) == {0: 1, 1: 2, 3: 6}[batch_index]
    assert_same_rows(
        continuous_retraining_loop(spark, data, backfill_out, complete=True), result
    )
    stores = [Workspace(spark, data, folder).models for folder in (out, backfill_out)]
    assert_same_rows(*(store.models.read() for store in stores))

    get_outcome = itemgetter("model_version", "n_pairs", "fired", "next_version")
    history = to_records(result.sort_by("request_id"))
    assert list(map(get_outcome, history)) == [
        (1, 12, False, None),
        (1, 35, True, 2),
        (1, 23, False, None),
        (2, 46, True, 3),
        (2, 23, False, None),
        (3, None, None, None),
    ]
    assert history[3]["yhat"] == pytest.approx([2.0] * 24)
    assert history[3]["retrained_at"] == hour(26 + 1 / 3600)
    assert column_values(stores[0].live.read(), "model_version") == [3]


def test_retraining_loop_matches_serving_and_monitor_sql(spark, data, out):
    levels = [(1 + h % 24 / 8) * (1, 4, 2)[max(h, 0) // 80] for h in range(-200, 217)]
    add_files(
        data,
        forecast_models=[model(1, base_level=2.0, temp_weight=0.1)],
        temp_outlooks=[row for issued in range(0, 200, 12) for row in outlook(issued)],
        meter_readings=[
            reading(h, y) for h, y in enumerate(levels, -200) if h % 50 != 7
        ],
        forecast_requests=[request(origin, origin) for origin in range(0, 240, 12)],
    )
    history = continuous_retraining_loop(spark, data, out, complete=True)
    assert (
        history.where("retrained_at IS NOT NULL AND next_version IS NOT NULL").count()
        > 0
    )
    assert set(column_values(history, "status")) == {"ok", "no_regressor", "no_history"}
    workspace = Workspace(spark, data, out)
    log = workspace.forecasts.log.read().toArrow()
    add_files(
        data,
        forecast_models=workspace.models.models.read().toArrow(),
        prediction_log=log,
    )
    expected_forecasts = run_sql(data, forecasts_sql.STREAM_SERVE_FORECASTS)
    assert_same_rows(log.select(expected_forecasts.column_names), expected_forecasts)
    decision_cols = ["origin", "n_pairs", "mae", "mape", "fired"]
    expected_decisions = run_sql(data, monitor_sql.STREAM_MONITOR).select(decision_cols)
    assert_same_rows(
        history.where("fired IS NOT NULL").select(*decision_cols), expected_decisions
    )
