"""Tests that jobs sharing an output folder see each other's writes and newly arrived input."""

from metercast.plans import monitoring, tracking
from metercast.stores.workspace import Workspace
from tests.compare import column_values, to_records
from tests.tables import add_files, forecast, hour, reading


def measured(hours, consumption=1.0, start_seq=0):
    return [
        reading(offset, consumption) | {"seq": start_seq + i}
        for i, offset in enumerate(hours)
    ]


def upload(upload_id, hours, consumption):
    lines = ["Time,Property_id,Consumption,Temp_outside,Year,Month,Day,Hour"]
    lines += [f"{hour(offset)},1,{consumption},5,2024,4,1,0" for offset in hours]
    metadata = {"upload_id": upload_id, "folder": "readings", "object_name": "day.csv"}
    return metadata | {
        "field_sep": ",",
        "uploaded_at": hour(max(hours)),
        "csv_text": "\n".join(lines),
    }


def test_pending_retrain_runs_once_and_is_not_registered_as_tracked_run(
    spark, data, out
):
    log = forecast(0, 2.0) + forecast(24, 2.0)
    add_files(
        data,
        meter_readings=measured(range(-100, 49)),
        prediction_log=log,
        training_runs=[],
    )
    assert column_values(monitoring.monitor_pass(spark, data, out), "status") == [
        "retrain"
    ]
    (run,) = to_records(monitoring.monitor_and_retrain(spark, data, out))
    assert (run["next_cursor"], run["model_version"]) == (hour(48), 1)
    assert to_records(monitoring.monitor_and_retrain(spark, data, out)) == []
    assert to_records(tracking.register_models(spark, data, out)) == []
    samples = to_records(Workspace(spark, data, out).metric_samples())
    gauges = {row["metric_name"]: row["sample_value"] for row in samples}
    assert gauges == {"model_mae": 1, "model_mape": 100, "retrain_total": 1}
