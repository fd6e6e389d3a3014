"""Test feature, request, metric and training run reports against hand-computed results."""

import json
from datetime import datetime

from metercast.operators.dashboards import WORKING_SET
from metercast.plans import (
    accuracy,
    dashboards,
    metrics,
    series,
    serving,
    tabular,
    tracking,
)
from tests.tables import (
    NAN,
    add_files,
    forecast,
    hour,
    outlook,
    reading,
    request,
    sample,
)
from tests.test_worked_examples import assert_rows


def second(n: float) -> datetime:
    return hour(n / 3600)


def test_alignment_uses_latest_finite_reading_and_prediction(spark, data):
    readings = [
        reading(1, 9.0),
        reading(1, 2.0),
        reading(1, NAN),
        reading(2, 4.0),
        reading(3, 1.0),
    ]
    log = forecast(0, 3.0, steps=[1, 2]) + forecast(-1, 7.0, steps=[3])
    log += forecast(-2, NAN, steps=[3]) + forecast(0, 1.0, property_id=2)
    add_files(data, meter_readings=readings, prediction_log=log)
    assert_rows(
        accuracy.align_by_time(spark, data),
        "ds origin y yhat residual n_predictions",
        [(hour(1), hour(0), 2, 3, -1, 1), (hour(2), hour(-1), 4, 7, -3, 2)],
    )
    assert_rows(
        accuracy.forecast_accuracy(spark, data),
        "property_id n_pairs mae mse rmse mape r2",
        [(1, 2, 2.0, 5.0, 5**0.5, 62.5, -4.0), (2, 0, None, None, None, None, None)],
    )


def test_request_resolves_origin_lookback_window_and_future_frame(spark, data):
    double_encoded = json.dumps(json.dumps({"from_date": str(hour(0.5))}))
    tz_aware = json.dumps({"from_date": f"{hour(0).isoformat()}Z"})
    add_files(
        data,
        forecast_requests=[
            request(n, 0) | {"payload": p}
            for n, p in enumerate([double_encoded, tz_aware])
        ],
        meter_readings=[
            reading(-24, 1.0),
            reading(-3, 0.0),
            reading(-1, 2.0),
            reading(1, 3.0),
        ],
        temp_outlooks=outlook(-2)
        + outlook(0, temp=-1.0, hours=[2])
        + outlook(0.25, temp=9.0),
    )
    assert_rows(
        serving.parse_requests(spark, data),
        "request_id valid from_date origin lookback_start horizon_end",
        [
            (0, True, hour(0.5), hour(0), hour(-24), hour(24)),
            (1, False, None, None, None, None),
        ],
    )
    assert_rows(
        serving.lookback_windows(spark, data),
        "ds hours_back y temp",
        [(hour(-3), 3, 1e-5, 5), (hour(-2), 2, None, None), (hour(-1), 1, 2, 5)],
    )
    assert_rows(
        serving.future_frames(spark, data),
        "step ds issued_at temp",
        [
            (step, hour(step), hour(0), -1 if step == 2 else None)
            for step in range(1, 25)
        ],
    )


def test_daily_windows_start_at_3pm(spark, data):
    temps = {21: 2.0, 22.5: 50.0, 23: NAN, 24: 6.0}
    add_files(
        data, meter_readings=[reading(h, 1.5, temp=temp) for h, temp in temps.items()]
    )
    assert_rows(
        series.daily_reading_slices(spark, data),
        "day_start n_closed n_half_open n_hours total_y",
        [(hour(0), 4, 4, 3, 4.5), (hour(24), 1, 0, 0, None)],
    )
    assert_rows(
        series.outlook_from_archive(spark, data),
        "step temp filled",
        [(21, 2, False), (22, 4, True), (23, 4, True), (24, 6, False)],
    )


def test_seasonal_terms_and_holiday_flags_use_local_time(spark, data):
    # Hour 15 is 06:00 the next day, a quarter of the way through the daily cycle.
    holidays = [("FI", "b"), ("FI", "a"), ("ZZ", "c")]
    calendar = [
        dict(holiday_date=hour(15).date(), country=c, holiday_name=n)
        for c, n in holidays
    ]
    add_files(
        data,
        meter_readings=[reading(15, 1.0), reading(33, 1.0)],
        holiday_calendar=calendar,
    )
    quarter_cycle_terms = [
        1.0,
        0.0,
        0.0,
        -1.0,
        -1.0,
        0.0,
        0.0,
        1.0,
        1.0,
        0.0,
        0.0,
        -1.0,
    ]
    expected_terms = [(hour(15), quarter_cycle_terms), (hour(33), [0.0, 1.0] * 6)]
    assert_rows(series.seasonal_terms(spark, data), "ds daily", expected_terms)
    expected_flags = [(1, ["a", "b"], True), (2, [], False)]
    assert_rows(
        series.holiday_flags(spark, data), "seq holidays is_holiday", expected_flags
    )


def test_trend_basis_is_scaled_to_training_window(spark, data):
    add_files(data, meter_readings=[reading(h, 1.0) for h in range(12 + 72)])
    expected = [(h / 11, [max(h - j, 0) / 11 for j in range(1, 11)]) for h in range(84)]
    assert_rows(series.trend_basis(spark, data), "t hinges", expected)


def test_standardization_is_fitted_on_reference_rows_only(spark, data):
    rows = [("reference", 1.0, 7.0), ("reference", 5.0, 7.0), ("current", 9.0, 10.0)]
    samples = [
        dict(sample_id=n, model_name="a", dataset_role=role, f1=f1, f2=f2, f3=NAN)
        for n, (role, f1, f2) in enumerate(rows)
    ]
    scaled_df = tabular.standardize_features(
        spark, add_files(data, lab_samples=samples)
    )
    expected = (
        [*values, *[None] * 9] for values in ([-1.0, 0.0], [1.0, 0.0], [3.0, 3.0])
    )
    assert_rows(scaled_df, "sample_id scaled", list(enumerate(expected)))


def test_metric_selectors_label_values_and_pod_ranking(spark, data):
    def make_pod_sample(seconds, value, pod_name):
        return sample(
            seconds, WORKING_SET, value, image="i", name="k8s_", pod_name=pod_name
        )

    pod_samples = [
        make_pod_sample(0, 9.0, "a"),
        make_pod_sample(60, 1.0, "a"),
        make_pod_sample(60, 2.0, "b"),
    ]
    add_files(
        data,
        metric_samples=[*pod_samples, sample(30, WORKING_SET, 5.0, id="/", image="")],
    )
    assert_rows(
        metrics.select_metrics(spark, data),
        "selector sample_value",
        [("no_image", 5), ("nodes", 5), ("pods", 1), ("pods", 2), ("pods", 9)],
    )
    assert_rows(
        metrics.label_values(spark, data),
        "label_name label_value n_series first_seen",
        [
            ("id", "/", 1, second(30)),
            ("image", "i", 2, second(0)),
            ("name", "k8s_", 2, second(0)),
            ("pod_name", "a", 1, second(0)),
            ("pod_name", "b", 1, second(60)),
        ],
    )
    ranking_df = dashboards.rank_pods_by_memory(spark, data)
    assert_rows(
        ranking_df,
        "place pod_name avg_bytes last_bytes",
        [(1, "b", 2, 2), (2, "a", 5, 1)],
    )


def test_drift_states_merge_into_intervals(spark, data):
    flags = [(0, 0.0), (15, 0.0), (30, 0.0), (30, 1.0), (45, NAN), (900, 1.0)]
    samples = [
        sample(seconds, "data_drift:dataset_drift", flag) for seconds, flag in flags
    ]
    assert_rows(
        dashboards.drift_state_intervals(
            spark, add_files(data, metric_samples=samples)
        ),
        "start_ts end_ts drifted n_samples",
        [(second(0), second(30), False, 2), (second(30), second(900), True, 2)],
    )


def test_latest_active_run_and_final_epoch_metrics(spark, data):
    run_metrics = [
        ("MAE", 2, 0.5),
        ("Loss", 1, 9),
        ("MAE", 2, 0.25),
        ("MAPE", 2, NAN),
        ("r2", None, 1),
    ]
    states = [("RUNNING", 1), ("PENDING", 1), ("RUNNING", 0), ("FAILED", 2)]
    runs = [
        dict(
            run_id=n,
            experiment_name="e",
            run_state=state,
            created_at=hour(h),
            metrics=[],
        )
        for n, (state, h) in enumerate(states)
    ]
    add_files(data, training_runs=[*runs[:3], runs[3] | {"metrics": run_metrics}])
    assert_rows(tracking.latest_active_run(spark, data), "run_id n_active", [(1, 3)])
    assert_rows(
        tracking.final_epoch_metrics(spark, data),
        "metric_name epoch_no metric_value",
        [("TRAINING_MAE", 2, 0.25), ("TRAINING_MAPE", 2, None)],
    )
