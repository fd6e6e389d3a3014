"""Test the retraining rule on synthetic cases and the monitor across successive runs."""

import pytest

from metercast.operators import joins
from metercast.plans import monitoring, monitoring_sql
from metercast.settings import RetrainRule
from metercast.stores.workspace import Workspace
from tests.compare import assert_same_rows, close, column_values, to_records, run_sql
from tests.holdout import actuals_by_property, assert_valid_run, latest_model_versions
from tests.tables import add_files, forecast, hour, load, reading

# property_id -> (reading hours, actual value, forecast value, expected status)
CASES = {
    1: (range(1, 25), 1.0, 1.5, "retrain"),
    2: (range(1, 25), 10.0, 11.0, "ok"),
    3: (range(1, 25), 0.01, 0.02, "ok"),
    4: (range(1, 24), 1.0, 2.0, "waiting"),
    5: (range(-2375, 25), 1.0, 2.0, "retrain"),
    6: (range(-2376, 25), 1.0, 2.0, "sparse"),
    7: (range(1, 25), 1.0, 2.0, "too_few"),
}
PROPERTY_WITHOUT_CURSOR = 7


@pytest.fixture
def cases(data):
    readings = [
        reading(h, y, property_id)
        for property_id, (hours, y, *_) in CASES.items()
        for h in hours
    ]
    log = [
        row
        for property_id, (_, _, yhat, _) in CASES.items()
        for row in forecast(0, yhat, property_id)
    ]
    ids_with_cursor = CASES.keys() - {PROPERTY_WITHOUT_CURSOR}
    cursors = [
        {"property_id": property_id, "cursor_time": hour(-9999)}
        for property_id in ids_with_cursor
    ]
    return add_files(
        data, meter_readings=readings, prediction_log=log, monitor_cursors=cursors
    )


@pytest.mark.parametrize(
    "decide", [monitoring.monitor_pass, monitoring.retrain_decision]
)
def test_retraining_requires_both_thresholds_min_rows_and_coverage(
    spark, cases, decide
):
    statuses = column_values(decide(spark, cases), "status", by="property_id")
    assert statuses == [case[-1] for case in CASES.values()]


def test_error_at_threshold_does_not_trigger_retraining(spark, cases):
    decisions = monitoring.retrain_decision(spark, cases, RetrainRule(max_mae=0.5))
    assert column_values(decisions, "status", by="property_id")[0] == "ok"


def test_missing_hour_shifts_positional_but_not_timestamp_alignment(spark, data):
    add_files(
        data,
        meter_readings=[reading(h, float(h)) for h in range(1, 49) if h != 40],
        prediction_log=forecast(0, float) + forecast(24, float),
    )
    assert column_values(monitoring.monitor_pass(spark, data), "mae") == [
        pytest.approx(2 / 3)
    ]
    assert column_values(monitoring.retrain_decision(spark, data), "mae") == [0]


@pytest.mark.parametrize(
    "job",
    [monitoring.monitor_pass, monitoring.alignment_audit, monitoring.retrain_decision],
)
def test_result_is_unchanged_when_ranges_exceed_broadcast_limit(
    spark, awkward, monkeypatch, job
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    reference_sql = getattr(monitoring_sql, job.__name__.upper())
    assert_same_rows(job(spark, awkward), run_sql(awkward, reference_sql))


def test_pass_without_prediction_log_returns_no_decisions(spark, data):
    add_files(data, meter_readings=[reading(0, 1.0)])
    assert monitoring.monitor_pass(spark, data).count() == 0


def test_second_pass_resumes_from_cursor_without_duplicate_triggers(spark, cases, out):
    first = monitoring.monitor_pass(spark, cases, out).toArrow()
    second = monitoring.monitor_pass(spark, cases, out).toArrow()
    assert "retrain" not in column_values(second, "status")
    resumed_from = column_values(second, "cursor_time", by="property_id")
    assert resumed_from == column_values(first, "next_cursor", by="property_id")

    store = Workspace(spark, cases, out).monitor
    assert sorted(column_values(store.requests.read(), "property_id")) == [1, 5]
    cursors = store.cursors.read().select("property_id", "cursor_time").collect()
    assert sorted(map(tuple, cursors)) == [
        (1, hour(24)),
        (5, hour(24)),
        (PROPERTY_WITHOUT_CURSOR, hour(1)),
    ]
    assert min(map(tuple, store.gauges.read().collect())) == (1, 0.5, 50, 1)


def test_restart_publishes_one_model_version_per_trigger(
    spark, smallest, out, crash_before
):
    with crash_before("live_models"):
        monitoring.monitor_and_retrain(spark, smallest, out)
    runs = to_records(monitoring.monitor_and_retrain(spark, smallest, out))

    decisions = to_records(run_sql(smallest, monitoring_sql.MONITOR_PASS))
    triggers = {
        row["property_id"]: row for row in decisions if row["status"] == "retrain"
    }
    actuals = actuals_by_property(to_records(load(smallest, "meter_readings")))
    assert sorted(run["property_id"] for run in runs) == sorted(triggers) != []
    for run in runs:
        trigger = triggers[run["property_id"]]
        assert close(
            [run["trigger_mae"], run["next_cursor"]],
            [trigger["mae"], trigger["next_cursor"]],
        )
        assert_valid_run(actuals[run["property_id"]], run)

    prior_versions = latest_model_versions(
        to_records(load(smallest, "forecast_models"))
    )
    trained_ids = [run["property_id"] for run in runs if run["yhat"]]
    new_versions = {
        property_id: prior_versions.get(property_id, 0) + 1
        for property_id in trained_ids
    }
    store = Workspace(spark, smallest, out).models
    for table in (store.models, store.versions):
        stored = table.read().select("property_id", "model_version").collect()
        assert sorted(map(tuple, stored)) == sorted(new_versions.items())
    live_versions = latest_model_versions(to_records(store.live.read()))
    assert (
        new_versions.items() <= live_versions.items()
        and live_versions.keys() >= prior_versions.keys()
    )


def test_cursor_advances_even_if_series_is_too_short_to_train(spark, cases, out):
    runs = monitoring.monitor_and_retrain(spark, cases, out).toArrow()
    assert column_values(runs, "model_version", by="property_id") == [None, 1]
    assert monitoring.monitor_and_retrain(spark, cases, out).count() == 0
