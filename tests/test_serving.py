"""Tests for forecast serving and its output tables, using hand-built inputs."""

import json
import math

import pytest

from metercast.operators.serving import explode_replies
from metercast.plans import serving
from metercast.sources.literals import literal_frame
from metercast.stores.workspace import Workspace
from tests.compare import column_values, to_records
from tests.tables import add_files, hour, load, model, outlook, reading, request

# Each forecast step repeats the value from the same hour of the previous day.
SEASONAL_NAIVE_WEIGHTS = [
    [float(lag == 24 - step) for lag in range(24)] for step in range(1, 25)
]


@pytest.fixture
def two_readings(data):
    """Inputs where the 24-hour lookback ending at hour 0 has only its first and last readings."""
    return add_files(
        data,
        meter_readings=[
            reading(-99, 0.25),
            reading(-23, 1.0),
            reading(0, 24.0),
            reading(5, 0.1),
        ],
        forecast_models=[model(1, base_level=-2.0, lag_weights=SEASONAL_NAIVE_WEIGHTS)],
        forecast_requests=[request(7, 0), request(8, 1)],
    )


def test_rejects_request_with_missing_outlook(spark, two_readings):
    statuses = column_values(
        serving.serve_forecasts(spark, two_readings), "status", by="request_id"
    )
    assert statuses == ["no_regressor", "no_history"]


def test_logs_forecasts_exactly_once_and_in_order(
    spark, two_readings, out, crash_before
):
    add_files(two_readings, temp_outlooks=outlook(0))
    with crash_before("prediction_log"):
        serving.serve_forecasts(spark, two_readings, out)
    add_files(two_readings, forecast_requests=[request(7, 0), request(3, 0.5)])
    serving.serve_forecasts(spark, two_readings, out)

    store = Workspace(spark, two_readings, out).forecasts
    log = store.log.read().toArrow()
    interpolated_and_floored = [0.25, 0.25, *range(1, 23)]
    assert column_values(log, "request_id", by="seq") == [7] * 24 + [3] * 24
    assert column_values(log, "yhat", by="seq") == pytest.approx(
        interpolated_and_floored * 2
    )
    assert [
        (row.request_id, row.status) for row in store.rejected.read().collect()
    ] == [(8, "no_history")]
    first, second = map(json.loads, column_values(store.replies.read(), "reply"))
    assert first == second
    assert (first["ds"]["23"], first["yhat"]["23"]) == (hour(24).isoformat(), 22)


def test_outlook_snapshot_is_fully_overwritten(spark, awkward, data, out):
    assert Workspace(spark, data, out).outlook_snapshot.read().count() == 0
    serving.replace_outlook_snapshot(spark, awkward, out)
    add_files(data, temp_outlooks=outlook(0) + outlook(1, hours=[1, 2]) * 2)
    snapshot = to_records(serving.replace_outlook_snapshot(spark, data, out))
    assert [(row["n_hours"], row["enough"]) for row in snapshot] == [(2, False)] * 2
    assert Workspace(spark, out, out).outlooks().count() == 2


def test_replies_contain_latest_prediction_per_hour(spark, awkward):
    expected = {}
    for row in to_records(load(awkward, "prediction_log")):
        value = (
            row["yhat"]
            if row["yhat"] is not None and math.isfinite(row["yhat"])
            else None
        )
        expected.setdefault((row["property_id"], row["origin"]), {})[row["ds"]] = value
    replies = to_records(serving.forecast_to_json(spark, awkward))
    assert len(replies) == len(expected)
    for row in replies:
        points = sorted(expected[row["property_id"], row["origin"]].items())
        assert row["n_points"] == len(points)
        assert json.loads(row["reply"]) == {
            "ds": {str(i): ds.isoformat() for i, (ds, _) in enumerate(points)},
            "yhat": {str(i): value for i, (_, value) in enumerate(points)},
        }


def test_explode_replies_matches_timestamps_and_values_by_key(spark):
    timestamps = {"10": hour(10).isoformat(), "9": hour(9).isoformat()}
    reply = json.dumps({"yhat": {"9": 0.1, "10": None}, "ds": timestamps})
    points = explode_replies(literal_frame(spark, [(reply,)], "reply string")).collect()
    assert sorted(map(tuple, points)) == [(9, hour(9), 0.1), (10, hour(10), None)]
