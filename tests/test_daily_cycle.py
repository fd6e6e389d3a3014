"""The daily job is idempotent and matches the result of running its stages sequentially."""

from collections import Counter
from operator import itemgetter

import pytest

from metercast.plans import ingest_sql, monitoring_sql
from metercast.plans.daily import run_daily_cycle
from metercast.plans.monitoring import RUN_RESULTS
from metercast.stores.workspace import Workspace
from metercast.streaming import forecasts_sql
from tests.compare import assert_same_rows, column_values, to_records, run_sql
from tests.holdout import actuals_by_property, assert_valid_run
from tests.tables import add_files, hour, load, model, outlook, request
from tests.test_shared_folder import measured, upload


def concat_with_seq(existing_rows, new_rows):
    next_seq = max(row["seq"] for row in existing_rows) + 1
    return existing_rows + [
        row | {"seq": seq} for seq, row in enumerate(new_rows, next_seq)
    ]


def test_daily_cycle_matches_sequential_stages_on_combined_tables(
    spark, smallest, tmp_path
):
    lines = to_records(run_sql(smallest, ingest_sql.INGEST_READING_UPLOADS))
    column_mapping = {"ds": "reading_time", "y": "consumption", "temp": "temp_outside"}
    uploaded = [
        {column_mapping.get(name, name): value for name, value in line.items()}
        for line in sorted(lines, key=itemgetter("upload_id", "line_no"))
        if line["status"] == "ok"
    ]
    readings = concat_with_seq(to_records(load(smallest, "meter_readings")), uploaded)
    unchanged_tables = "forecast_requests temp_outlooks forecast_models monitor_cursors holiday_calendar"
    tables = {name: load(smallest, name) for name in unchanged_tables.split()}
    combined_dir = add_files(tmp_path, meter_readings=readings, **tables)
    requests = to_records(tables["forecast_requests"])
    received_at_by_id = {row["request_id"]: row["received_at"] for row in requests}
    forecasts = to_records(run_sql(combined_dir, forecasts_sql.STREAM_SERVE_FORECASTS))
    forecasts.sort(
        key=lambda row: (
            received_at_by_id[row["request_id"]],
            row["request_id"],
            row["step"],
        )
    )
    prediction_log = concat_with_seq(
        to_records(load(smallest, "prediction_log")), forecasts
    )
    monitor_result = run_sql(
        add_files(combined_dir, prediction_log=prediction_log),
        monitoring_sql.MONITOR_PASS,
    )

    result = run_daily_cycle(spark, smallest).toArrow()
    decision_columns = [
        "property_id",
        "status",
        "trigger_mae",
        "trigger_mape",
        "next_cursor",
    ]
    expected = monitor_result.select(
        [name.removeprefix("trigger_") for name in decision_columns]
    )
    assert_same_rows(
        result.select(decision_columns), expected.rename_columns(decision_columns)
    )
    assert "retrain" in column_values(result, "status")
    n_appended = Counter(row["property_id"] for row in uploaded)
    n_served = Counter(row["property_id"] for row in forecasts if row["step"] == 1)
    actuals = actuals_by_property(readings)
    for row in to_records(result):
        property_id = row["property_id"]
        assert (row["n_appended"], row["n_served"]) == (
            n_appended[property_id],
            n_served[property_id],
        )
        if row["status"] == "retrain":
            assert_valid_run(actuals[property_id], row)
        else:
            assert {row[name] for name in RUN_RESULTS} == {None}


def test_restarts_are_idempotent_and_retrained_models_serve_next_day(
    spark, data, out, crash_before
):
    first_upload = upload(1, range(1, 49), 2)
    first_upload["csv_text"] += "\na made-up broken line"
    add_files(
        data,
        meter_readings=measured(range(-150, 1), 2.0),
        csv_uploads=[first_upload],
        forecast_models=[model(1, base_level=1.0)],
        temp_outlooks=outlook(0) + outlook(24) + outlook(48),
        forecast_requests=[
            request(1, 0),
            request(2, 24),
            request(2, 24),
            request(3, 500),
        ],
    )
    for table in ("uploaded_readings", "live_models"):
        with crash_before(table):
            run_daily_cycle(spark, data, out)
    get_outcome = itemgetter(
        "n_appended", "n_served", "status", "next_cursor", "model_version"
    )
    (first_run,) = to_records(run_daily_cycle(spark, data, out))
    assert get_outcome(first_run) == (48, 2, "retrain", hour(48), 2)
    assert (
        first_run["trigger_mae"],
        first_run["trigger_mape"],
        first_run["n_train"],
    ) == (1, 50, 127)

    add_files(
        data,
        csv_uploads=[upload(2, range(49, 73), 2)],
        forecast_requests=[request(4, 48)],
    )
    (second_run,) = to_records(run_daily_cycle(spark, data, out))
    assert get_outcome(second_run) == (72, 3, "ok", hour(48), None)
    assert second_run["trigger_mae"] == pytest.approx(0, abs=1e-6)
    workspace = Workspace(spark, data, out)
    assert column_values(workspace.uploads.quarantine.read(), "status") == ["bad_shape"]
    assert column_values(workspace.forecasts.rejected.read(), "status") == [
        "no_history"
    ]
    assert (
        column_values(workspace.forecasts.log.read(), "model_version", by="seq")
        == [1] * 48 + [2] * 24
    )
    assert column_values(workspace.monitor.requests.read(), "until_time") == [hour(48)]
    assert column_values(workspace.models.versions.read(), "model_version") == [2]
    assert column_values(workspace.models.live.read(), "model_version") == [2]
