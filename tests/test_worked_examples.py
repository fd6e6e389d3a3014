"""Test reports against hand-computed results, covering ties, gaps and boundary values."""

import json
from datetime import date, datetime

import pytest

from metercast.operators.dashboards import RECEIVED, WORKING_SET
from metercast.plans import (
    accuracy,
    dashboards,
    drift,
    monitoring,
    series,
    serving,
    tabular,
    tracking,
)
from tests.compare import close, to_records
from tests.tables import (
    NAN,
    add_files,
    forecast,
    hour,
    model,
    outlook,
    reading,
    request,
    sample,
)

# Persistence model: the forecast for every step equals the reading at the origin.
PERSISTENCE_WEIGHTS = [[1.0] + [0.0] * 23] * 24


def assert_rows(df, columns: str, expected: list[tuple]):
    """Assert that the given columns match the expected rows after sorting by those columns."""
    rows = [tuple(row[name] for name in columns.split()) for row in to_records(df)]
    assert close(sorted(rows), expected), sorted(rows)


@pytest.fixture
def five_days(data):
    """Readings of 10, missing hour 60. Daily errors are 20, 25, 25 and 40%; day 5 is incomplete."""
    forecasts = [
        forecast(24 * day, yhat)
        for day, yhat in enumerate([99.0, 12.5, 12.5, 14.0, 99.0])
    ]
    readings = [reading(h, 10.0) for h in range(1, 120) if h != 60]
    return add_files(
        data,
        meter_readings=readings,
        prediction_log=sum(forecasts, []) + forecast(0, 12.0),
    )


def test_retrain_history(spark, five_days):
    assert_rows(
        monitoring.retrain_history(spark, five_days),
        "origin cursor_time n_pairs mae mape fired retrains",
        [
            (hour(0), hour(1), 23, None, None, False, 0),
            (hour(24), hour(1), 47, 2.5, 25.0, True, 1),
            (hour(48), hour(48), 23, None, None, False, 1),
            (hour(72), hour(48), 47, 4.0, 40.0, True, 2),
        ],
    )


def test_retrain_limit_sweep(spark, five_days):
    assert_rows(
        monitoring.retrain_limit_sweep(spark, five_days, [1, 2.5], [20, 50]),
        "max_mae max_mape n_origins n_judged n_fired n_properties max_retrains",
        [
            (1, 20, 4, 2, 2, 1, 2),
            (1, 50, 4, 3, 0, 0, 0),
            (2.5, 20, 4, 3, 1, 1, 1),
            (2.5, 50, 4, 3, 0, 0, 0),
        ],
    )


def test_forecast_components(spark, data):
    weights = {
        "base_level": 1.0,
        "trend_slope": 2.4,
        "daily_weights": [0.0, 3.0] + [0.0] * 10,
        "holiday_weight": -20.0,
        "temp_weight": 0.2,
        "lag_weights": [[0.0, 0.5] + [0.0] * 22] * 24,
    }
    holiday = {
        "holiday_date": date(2024, 3, 30),
        "country": "FI",
        "holiday_name": "Feast",
    }
    add_files(
        data,
        meter_readings=[*(reading(h, 2.0) for h in range(-23, -1)), reading(0, 6.0)],
        forecast_models=[model(1, published=0, **weights)],
        temp_outlooks=outlook(0),
        holiday_calendar=[holiday, holiday | {"holiday_name": "Other feast"}],
        forecast_requests=[request(1, 0), request(2, 1)],
    )
    # Step 3 is 18:00 on Friday; steps 9 and 21 are 00:00 and 12:00 on the Saturday holiday.
    assert_rows(
        serving.forecast_components(spark, data).where("step IN (3, 9, 21)"),
        "request_id step trend yearly weekly daily holiday weather lags unfloored",
        [
            (1, 3, 1.3, 0.0, 0.0, 0.0, 0.0, 1.0, 2.0, 4.3),
            (1, 9, 1.9, 0.0, 0.0, 3.0, -20.0, 1.0, 2.0, -12.1),
            (1, 21, 3.1, 0.0, 0.0, -3.0, -20.0, 1.0, 2.0, -16.9),
        ],
    )


def test_lag_matrix(spark, data):
    rows = [reading(h, float(h)) for h in [*range(1, 49), 50]] + [reading(1, 0.0)]
    add_files(data, meter_readings=rows + [reading(h, 1.0, 2) for h in range(47)])
    assert_rows(
        series.lag_matrix(spark, data),
        "origin lags targets complete",
        [
            (hour(24), [1e-5, *range(2, 25)], [*range(25, 49)], True),
            (hour(25), [*range(2, 26)], [*range(26, 49), None], False),
            (hour(26), [*range(3, 27)], [*range(27, 49), None, 50], False),
        ],
    )


def test_model_as_of(spark, data):
    publish_hours = {1: 0.5, 3: 5, 2: 5, 4: 5.01}
    models = [model(10 * n, version=n, published=h) for n, h in publish_hours.items()]
    requests = [
        request(1, 0, received=9),
        request(2, 4),
        request(3, 5.9),
        request(4, 9, 2),
    ]
    add_files(data, forecast_models=models, forecast_requests=requests + requests[:2])
    assert_rows(
        serving.model_as_of(spark, data),
        "request_id run_id model_version age_hours",
        [
            (1, None, None, None),
            (2, 10, 1, 3.5),
            (3, 30, 3, 0.0),
            (4, None, None, None),
        ],
    )


def test_validate_requests(spark, data):
    add_files(
        data,
        meter_readings=[reading(h, 1.0) for h in (-24, -23, -22, 0, 0, 1)]
        + [reading(2, NAN)],
        temp_outlooks=outlook(0, hours=range(1, 49)) + outlook(1, hours=range(1, 24)),
        forecast_requests=[
            *(request(n, n) for n in range(3)),
            request(3, 0) | {"payload": "{"},
        ],
    )
    assert_rows(
        serving.validate_requests(spark, data),
        "request_id n_observed span_hours n_outlook status",
        [
            (0, 3, 24, 24, "ok"),
            (1, 3, 24, 23, "no_regressor"),
            (2, 2, 2, 22, "no_history"),
            (3, 0, 0, 0, "bad_request"),
        ],
    )


def test_accuracy_by_model_version(spark, data):
    forecasts = [
        forecast(origin, yhat, steps=[1, 2])
        for origin, yhat in [(-2, 9.0), (0, 6.0), (2, 5.0)]
    ]
    add_files(
        data,
        meter_readings=[reading(h, 4.0) for h in (-1, 0, 1, 2, 4)],
        prediction_log=sum(forecasts, []),
        forecast_models=[
            model(n, version=n, published=h) for n, h in enumerate([0, 0, 2, 3], 1)
        ],
    )
    assert_rows(
        accuracy.accuracy_by_model_version(spark, data),
        "model_version n_pairs mae mape previous_mae improved",
        [
            (1, 0, None, None, None, None),
            (2, 2, 2.0, 50.0, None, None),
            (3, 1, 1.0, 25.0, 2.0, True),
            (4, 0, None, None, 1.0, None),
        ],
    )


@pytest.fixture
def samples(data):
    """On Sunday, f1 is disjoint from its baseline and f2 overlaps it. Monday's values are null."""
    sunday = datetime(2024, 3, 31, 23, 59, 59)
    monday = datetime(2024, 4, 1)
    rows = [("reference", None, n, f2, 1.0) for n, f2 in enumerate([1, 1, 2, 2])]
    rows += [("current", sunday, 10 + n, f2, NAN) for n, f2 in enumerate([1, 2, 2, 2])]
    rows += [("current", monday, None, None, None)]
    columns = ("dataset_role", "sampled_at", "f1", "f2", "f3")
    records = [
        dict(zip(columns, row), sample_id=n, model_name="m")
        for n, row in enumerate(rows)
    ]
    return add_files(data, lab_samples=records)


def test_feature_drift(spark, samples):
    assert_rows(
        drift.feature_drift(spark, samples).where("feature IN ('f1', 'f2', 'f3')"),
        "feature n_reference n_current ks_stat p_value drifted",
        [
            ("f1", 4, 4, 1.0, pytest.approx(0.036631, abs=1e-6), True),
            ("f2", 4, 4, 0.25, pytest.approx(0.999633, abs=1e-6), False),
            ("f3", 4, 0, None, None, None),
        ],
    )


def test_weekly_dataset_drift(spark, samples):
    assert_rows(
        drift.weekly_dataset_drift(spark, samples),
        "week_start n_rows n_features n_drifted share_drifted dataset_drift",
        [
            (date(2024, 3, 25), 4, 2, 1, 0.5, True),
            (date(2024, 4, 1), 1, 0, 0, None, None),
        ],
    )


def test_target_drift(spark, data):
    values = {-1: 1.0, 0: 2.0, 1: 2.0, 168: 3.0}
    readings = [reading(0, 9.0), *(reading(h, y) for h, y in values.items())]
    add_files(
        data, meter_readings=readings, prediction_log=forecast(0, 1.0, steps=[1, 168])
    )
    assert_rows(
        drift.target_drift(spark, data),
        "kind n_reference n_current ks_stat p_value drifted",
        [
            ("prediction", 0, 2, None, None, None),
            ("target", 2, 2, 0.5, pytest.approx(0.963945, abs=1e-6), False),
        ],
    )


def test_score_instances(spark, data):
    artifact = {
        "means": [1, 10],
        "scales": [2, 5],
        "weights": [[4, -1]],
        "intercepts": [0.5],
    }
    requests = [(1, 7, [[3, 0], [3], [3, None], [1, 10]]), (2, 7, []), (3, 8, [[1, 2]])]
    rows = [
        {
            "request_id": n,
            "run_id": run_id,
            "payload": json.dumps({"instances": instances}),
        }
        for n, run_id, instances in requests + requests[:1]
    ]
    add_files(
        data, training_runs=[{"run_id": 7, "artifact": artifact}], scoring_requests=rows
    )
    assert_rows(
        tabular.score_instances(spark, data),
        "request_id pos status prediction",
        [
            (1, 1, "ok", 6.5),
            (1, 2, "bad_instance", None),
            (1, 3, "bad_instance", None),
            (1, 4, "ok", 0.5),
            (2, 0, "bad_payload", None),
            (3, 0, "no_model", None),
        ],
    )


def test_metric_gate(spark, data):
    metrics_by_run = {
        1: [("rmse", 5.0), ("rmse", 0.9), ("r2", 0.3), ("mae", 0.8)],
        2: [("rmse", 0.1), ("r2", 0.9), ("mae", 0.1)],
        3: [("RMSE", 0.1), ("r2", 0.1), ("mae", 0.1), ("mae", NAN)],
    }
    runs = [
        {
            "run_id": n,
            "metrics": [
                {"metric_name": name, "metric_value": v} for name, v in metrics
            ],
        }
        for n, metrics in metrics_by_run.items()
    ]
    add_files(data, training_runs=[*runs, {"run_id": 4, "property_id": 1}])
    assert_rows(
        tracking.metric_gate(spark, data),
        "run_id rmse failed passed passed_r2_min",
        [
            (1, 0.9, [], True, True),
            (2, 0.1, ["r2"], False, True),
            (3, None, ["mae", "rmse"], False, False),
        ],
    )


@pytest.fixture
def nodes(data):
    def make_node_sample(node, name, value, second=0, **labels):
        return sample(
            second, name, value, kubernetes_io_hostname=node, **{"id": "/"} | labels
        )

    rows = [make_node_sample(node, "machine_memory_bytes", 200.0) for node in "ab"]
    rows += [
        make_node_sample(node, WORKING_SET, used)
        for node, used in zip("aabc", [10.0, 130.0, 180.0, 7.0])
    ]
    rows += [make_node_sample("a", WORKING_SET, 999.0, id="/pod")]
    rows += [
        make_node_sample(node, RECEIVED, 2.0 * second + 60, second)
        for node in "ab"
        for second in (-30, 0)
    ]
    return add_files(data, metric_samples=rows)


def test_node_usage_dashboard(spark, nodes):
    assert_rows(
        dashboards.node_usage_dashboard(spark, nodes),
        "node resource used total pct band",
        [
            ("a", "memory", 130.0, 200.0, 65.0, "orange"),
            ("b", "memory", 180.0, 200.0, 90.0, "red"),
            ("c", "memory", 7.0, None, None, None),
        ],
    )


def test_cluster_and_network_panels_filter_by_node(spark, nodes):
    assert_rows(
        dashboards.cluster_usage_dashboard(spark, nodes, nodes="a|b"), "pct", [(77.5,)]
    )
    traffic_df = dashboards.network_pressure(spark, nodes, nodes="b")
    assert_rows(
        traffic_df, "scope node received", [("all", "", 2.0), ("node", "b", 2.0)]
    )


def test_replies_round_trip_through_json_files(spark, data, out):
    log = (
        forecast(0, 1.5, steps=[1, 3])
        + forecast(0, 0.1, steps=[1])
        + forecast(0, NAN, steps=[4])
    )
    serving.forecast_to_json(spark, add_files(data, prediction_log=log)).write.json(out)
    assert_rows(
        serving.read_replies(spark, out),
        "origin idx ds yhat",
        [
            (hour(0), 0, hour(1), 0.1),
            (hour(0), 1, hour(3), 1.5),
            (hour(0), 2, hour(4), None),
        ],
    )
