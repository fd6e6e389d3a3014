"""Each upload is ingested exactly once across jobs and is visible to every stream."""

from operator import itemgetter

import pytest

from metercast.plans.daily import run_daily_cycle
from metercast.plans.ingest import append_daily_readings, ingest_reading_uploads
from metercast.stores.workspace import Workspace
from metercast.streaming import monitor_sql
from metercast.streaming.loop import continuous_retraining_loop
from metercast.streaming.monitor import monitor_uploaded_readings, stream_retrain
from metercast.streaming.readings import stream_ingest_uploads
from tests.compare import assert_same_rows, column_values, to_records, run_sql
from tests.tables import add_files, forecast, hour, model, outlook, reading, request
from tests.test_shared_folder import measured, upload
from tests.test_streams import split_into_batches


def test_uploads_are_ingested_exactly_once_across_jobs(spark, data, out, crash_before):
    daily_upload = upload(7, range(1, 25), 2)
    daily_upload["csv_text"] += "\na made-up broken line"
    log = forecast(0, 2.0)
    add_files(
        data,
        meter_readings=measured(range(-9, 1)),
        csv_uploads=[daily_upload],
        prediction_log=log,
    )
    with crash_before("upload_ledger"):
        stream_ingest_uploads(spark, data, out)
    add_files(data, csv_uploads=[upload(3, range(25, 31), 2)], forecast_requests=[])
    assert column_values(append_daily_readings(spark, data, out), "n_appended") == [30]
    assert column_values(
        stream_ingest_uploads(spark, data, out), "n_ok", by="upload_id"
    ) == [6, 24]
    assert ingest_reading_uploads(spark, data, out).count() == 31
    assert column_values(run_daily_cycle(spark, data, out), "n_appended") == [30]
    assert column_values(
        monitor_uploaded_readings(spark, data, out, complete=True), "n_uploaded"
    ) == [24]
    uploaded_df = Workspace(spark, data, out).uploads.readings.read()
    assert column_values(uploaded_df, "seq", by="ds") == list(range(1, 31))


def test_reading_ingested_uploads_requires_no_sort_or_shuffle(spark, data, out):
    add_files(
        data, meter_readings=measured(range(3)), csv_uploads=[upload(1, range(2, 5), 2)]
    )
    ingest_reading_uploads(spark, data, out)
    readings_df = Workspace(spark, data, out).readings()
    plan = readings_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "ExistingRDD" not in plan
    assert column_values(readings_df, "consumption", by="seq") == [1, 1, 1, 2, 2, 2]


def test_monitor_uses_latest_arriving_reading_regardless_of_source(spark, data):
    def make_upload(upload_id, hours, consumption, upload_hour):
        return upload(upload_id, hours, consumption) | {
            "uploaded_at": hour(upload_hour)
        }

    corrections = [reading(30, 7.0, arrives=50), reading(31, 4.0, arrives=45)]
    # This reading has the highest seq, but arrived before the other reading for the same hour.
    stale_reading = reading(31, 9.0, arrives=41)
    uploads = [
        make_upload(5, range(25, 40), 1, 40),
        make_upload(2, [30, 32], 3, 50),
        make_upload(1, range(32, 49), 1, 50),
    ]
    add_files(
        data,
        meter_readings=[
            *(reading(h, 1.0) for h in range(25)),
            *corrections,
            stale_reading,
        ],
        csv_uploads=[*uploads, make_upload(9, range(49), 8, 51)],
        prediction_log=forecast(0, 1.0) + forecast(24, 1.0),
    )
    get_decision_fields = itemgetter("judged_at", "n_uploaded", "n_pairs", "mae")
    assert sorted(
        map(get_decision_fields, to_records(monitor_uploaded_readings(spark, data)))
    ) == [
        (hour(24), 0, 23, None),
        (hour(50), 34, 47, pytest.approx((2 + 3 + 2) / 24)),
    ]


def test_incremental_runs_over_three_streams_match_batch_decisions(
    spark, smallest, data, out, crash_before
):
    order_columns = {"meter_readings": "appended_at", "prediction_log": "origin"}
    first, second, last = split_into_batches(
        smallest, order_columns | {"csv_uploads": "uploaded_at"}, (0.8, 0.97)
    )
    with crash_before("reading_history"):
        monitor_uploaded_readings(spark, add_files(data, **first), out)
    monitor_uploaded_readings(spark, add_files(data, **second), out)
    decisions_df = monitor_uploaded_readings(
        spark, add_files(data, **last), out, complete=True
    )
    assert max(column_values(decisions_df, "n_uploaded")) > 0
    assert_same_rows(
        decisions_df, run_sql(smallest, monitor_sql.MONITOR_UPLOADED_READINGS)
    )


def test_retraining_jobs_train_on_uploaded_readings(spark, data, tmp_path):
    add_files(
        data,
        meter_readings=measured(range(-150, -100), 2.0),
        csv_uploads=[
            upload(end, range(end - 23, end + 1), 2) for end in range(-96, 49, 24)
        ],
        prediction_log=forecast(0, 1.0) + forecast(24, 1.0),
        forecast_models=[model(1, base_level=1.0)],
        temp_outlooks=outlook(0) + outlook(24),
        forecast_requests=[request(1, 0), request(2, 24)],
    )
    for job in (stream_retrain, continuous_retraining_loop):
        out = str(tmp_path / job.__name__)
        stream_ingest_uploads(spark, data, out)
        job(spark, data, out, complete=True)
        (run,) = to_records(Workspace(spark, data, out).models.runs.read())
        assert (run["judged_at"], run["n_train"], run["model_version"]) == (
            hour(48),
            127,
            2,
        )
