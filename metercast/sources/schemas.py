"""Declared schemas for all input tables. Timestamps are wall-clock times without a time zone."""

LAB_FEATURES = tuple(f"f{number}" for number in range(1, 12))

MODEL_WEIGHTS = (
    "base_level double, trend_slope double, yearly_weights array<double>, "
    "weekly_weights array<double>, daily_weights array<double>, holiday_weight double, "
    "temp_weight double, lag_weights array<array<double>>"
)

# Optional model parameters: trend changepoints and per-holiday weights.
MODEL_DETAILS = (
    "changepoints array<timestamp_ntz>, slope_changes array<double>, holiday_names array<string>, "
    "holiday_weights array<double>"
)

SCHEMAS = {
    "meter_readings": (
        "seq bigint, property_id bigint, reading_time timestamp_ntz, consumption double, "
        "temp_outside double, cal_year int, cal_month int, cal_day int, cal_hour int, "
        "appended_at timestamp_ntz"
    ),
    "csv_uploads": (
        "upload_id bigint, folder string, object_name string, field_sep string, "
        "uploaded_at timestamp_ntz, csv_text string"
    ),
    "temp_outlooks": (
        "property_id bigint, issued_at timestamp_ntz, ds timestamp_ntz, temp_outside double"
    ),
    "forecast_requests": (
        "request_id bigint, property_id bigint, received_at timestamp_ntz, payload string"
    ),
    "prediction_log": (
        "seq bigint, property_id bigint, origin timestamp_ntz, ds timestamp_ntz, yhat double"
    ),
    "monitor_cursors": "seq bigint, property_id bigint, cursor_time timestamp_ntz",
    "forecast_models": (
        "run_id bigint, property_id bigint, model_version int, published_at timestamp_ntz, "
        f"trained_until timestamp_ntz, {MODEL_WEIGHTS}"
    ),
    "training_runs": (
        "run_id bigint, experiment_name string, property_id bigint, run_state string, "
        "created_at timestamp_ntz, finished_at timestamp_ntz, model_uri string, "
        "params map<string,string>, "
        "metrics array<struct<metric_name: string, epoch_no: int, metric_value: double>>, "
        "artifact struct<means: array<double>, scales: array<double>, "
        "weights: array<array<double>>, intercepts: array<double>>"
    ),
    "lab_samples": (
        "sample_id bigint, model_name string, dataset_role string, sampled_at timestamp_ntz, "
        + "".join(f"{feature} double, " for feature in LAB_FEATURES)
        + "quality int"
    ),
    "scoring_requests": (
        "request_id bigint, run_id bigint, received_at timestamp_ntz, payload string"
    ),
    "metric_samples": (
        "ts timestamp_ntz, metric_name string, labels map<string,string>, sample_value double, "
        "received_at timestamp_ntz"
    ),
    "holiday_calendar": "holiday_date date, country string, holiday_name string",
}
