"""Tests that a serving batch reads full history only for the properties in that batch."""

import pytest

from metercast.operators import joins, narrow_serving
from metercast.operators.days import actual_days
from metercast.plans.ingest import ingest_reading_uploads
from metercast.sources.literals import literal_frame
from metercast.stores.history import ReadingHistory
from metercast.stores.workspace import Workspace
from metercast.streaming.forecasts import stream_serve_forecasts
from tests.compare import column_values
from tests.tables import NAN, add_files, hour, model, outlook, reading, request
from tests.test_shared_folder import upload


def with_seq(readings, start_seq):
    return [row | {"seq": seq} for seq, row in enumerate(readings, start_seq)]


@pytest.fixture
def first_property(spark):
    return literal_frame(spark, [(1,)], "property_id bigint")


def test_history_scans_one_bucket_and_writes_each_reading_once(
    spark, data, out, first_property
):
    add_files(
        data, meter_readings=with_seq([reading(0, 1.0, n) for n in range(300)], -300)
    )
    history_df = Workspace(spark, data, out).readings_of(first_property)
    assert history_df.count() == len(history_df.inputFiles()) == 1

    add_files(
        data, meter_readings=with_seq([reading(1, 2.0), reading(1, 2.0, None)], 0)
    )
    for _ in range(2):
        history_df = Workspace(spark, data, out).readings_of(first_property)
    assert column_values(history_df, "consumption", by="seq") == [1, 2]
    table = ReadingHistory(spark, f"{out}/by_property/metered").table
    assert [table.read_write(token).count() for token in table.recent_tokens()] == [
        2,
        300,
    ]


def test_history_preserves_order_after_ingesting_and_storing_readings(
    spark, data, out, first_property
):
    def assert_matches_full_scan():
        workspace = Workspace(spark, data, out)
        history_df = workspace.readings_of(first_property)
        full_scan_df = (
            workspace.readings().where("property_id = 1").select(*history_df.columns)
        )
        assert (
            history_df.orderBy("seq").collect() == full_scan_df.orderBy("seq").collect()
        )

    for day in (1, 2):
        metered = with_seq([reading(day, 1.0), reading(day, 1.0, 2)], 10 * day)
        add_files(
            data,
            meter_readings=metered,
            csv_uploads=[upload(day, range(day, 5), day + 1)],
        )
        ingest_reading_uploads(spark, data, out)
        assert_matches_full_scan()
        Workspace(spark, data, out).store_readings()
    assert_matches_full_scan()


def test_forecast_floor_reflects_historical_corrections(spark, data, out, crash_before):
    readings = [
        reading(-900, 0.25),
        reading(-500, 0.5),
        reading(-23, 1.0),
        reading(0, 2.0),
    ]
    add_files(
        data,
        meter_readings=readings,
        forecast_models=[model(1, base_level=-2.0)],
        temp_outlooks=outlook(0),
        forecast_requests=[request(1, 0)],
    )
    stream_serve_forecasts(spark, data, out)

    higher_floor_rows = with_seq(
        [reading(-900, 3.0), reading(5, 0.1), reading(-900, 0.1, 2)], 10
    )
    add_files(data, meter_readings=higher_floor_rows, forecast_requests=[request(2, 0)])
    with crash_before("answers"):
        stream_serve_forecasts(spark, data, out)
    stream_serve_forecasts(spark, data, out)

    lower_floor_rows = with_seq([reading(-700, 0.375)], 20)
    add_files(data, meter_readings=lower_floor_rows, forecast_requests=[request(3, 0)])
    log = stream_serve_forecasts(spark, data, out)
    assert (
        column_values(log, "yhat", by="request_id")
        == [0.25] * 24 + [0.5] * 24 + [0.375] * 24
    )
    assert ReadingHistory(spark, f"{out}/by_property/metered").table.read().count() == 8


@pytest.mark.parametrize(("most_broadcast", "folded"), [(100, {1}), (0, {1, 2, None})])
def test_reaggregates_history_only_for_floored_forecasts(
    spark, data, monkeypatch, most_broadcast, folded
):
    lookbacks = [
        reading(offset, 1.0, property_id)
        for property_id in (1, 2)
        for offset in (-23, 0)
    ]
    edge_cases = [
        reading(-90, None),
        reading(-91, NAN),
        reading(-9.5, 0.1),
        reading(-92, 0.1, None),
    ]
    add_files(
        data,
        meter_readings=[
            *lookbacks,
            *edge_cases,
            reading(0, 0.5),
            reading(0, 0.5),
            reading(1, 0.1),
        ],
        forecast_models=[
            model(1, base_level=-2.0),
            model(2, property_id=2, base_level=3.0),
        ],
        temp_outlooks=outlook(0) + outlook(0, 2),
        forecast_requests=[
            request(1, 0),
            request(1, 0),
            request(2, 0, 2),
            request(3, 0, None),
        ],
    )
    captured_inputs = []

    def spy_actual_days(readings):
        captured_inputs.append(readings.toArrow())
        return actual_days(readings)

    monkeypatch.setattr(narrow_serving, "actual_days", spy_actual_days)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", most_broadcast)
    log = stream_serve_forecasts(spark, data)
    assert column_values(log, "yhat", by="request_id") == [0.5] * 24 + [3.0] * 24
    assert set(column_values(captured_inputs[-1], "property_id")) == folded
    assert max(column_values(captured_inputs[-1], "reading_time")) == hour(0)
