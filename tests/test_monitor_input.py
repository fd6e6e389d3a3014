"""Test the stateful monitor's input: history is reloaded on demand and resends are deduplicated."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit

from metercast.sources.inputs import read_input, stream_input
from metercast.stores.history import N_BUCKETS, ReadingHistory
from metercast.stores.workspace import Workspace
from metercast.streaming import monitor, monitor_sql
from metercast.streaming.arrivals import Arrivals
from metercast.streaming.events import pack_events
from metercast.streaming.watch import GRACE_PERIOD
from tests.compare import assert_same_rows, column_values, run_sql
from tests.tables import add_files, forecast, hour, reading
from tests.test_stream_monitor import measured


def test_forecast_for_hours_evicted_from_state_is_evaluated(spark, data, out):
    end = 24 * 60
    log = forecast(0, 1.0, steps=[2, 3]) + forecast(end, 1.0, property_id=2)
    add_files(data, meter_readings=measured(range(1, end + 1)), prediction_log=log)
    assert column_values(monitor.stream_monitor(spark, data, out), "n_pairs") == [2]
    hindcast = forecast(end, 2.0, steps=range(100 - end, 124 - end))
    add_files(
        data, meter_readings=measured(range(end + 1, end + 25)), prediction_log=hindcast
    )
    decisions = monitor.stream_monitor(spark, data, out, complete=True)
    assert column_values(decisions, "mae", by="origin") == [None, 1.0]
    assert_same_rows(decisions, run_sql(data, monitor_sql.STREAM_MONITOR))


def test_hot_key_payload_size_is_independent_of_resend_count(spark, tmp_path):
    def get_payload_size(n_resends):
        arrival_hours = (48 + 72 * n / n_resends for n in range(n_resends))
        resent = [
            reading(h, arrival, arrives=arrival)
            for arrival in arrival_hours
            for h in range(48)
        ]
        data = add_files(tmp_path / str(n_resends), meter_readings=resent)
        batch = read_input(spark, data, "meter_readings").withColumn(
            "complete", lit(True)
        )
        arrivals = Arrivals(Workspace(spark, data, f"{data}/out"), f"{data}/out")
        events = pack_events(
            arrivals.release(batch, "all"), arrivals.history(), GRACE_PERIOD
        )
        return events.agg(F.sum(length("versions"))).first()[0]

    assert get_payload_size(10) == get_payload_size(1000)


def test_correction_applies_if_received_before_forecast_end(spark, data):
    early = [reading(h, 1.0, arrives=0) for h in range(1, 49)]
    corrections = [
        reading(30, value, arrives=h) for value, h in [(25.0, 47.5), (49.0, 48.5)]
    ]
    log = forecast(0, 1.0) + forecast(24, 1.0)
    add_files(data, meter_readings=early * 10 + corrections, prediction_log=log)
    assert column_values(monitor.stream_monitor(spark, data), "mae", by="origin") == [
        None,
        1.0,
    ]


def test_deduplicating_resends_preserves_decisions(spark, data):
    rng = random.Random(0)
    readings = [
        reading(h, rng.uniform(1, 2), arrives=h + rng.uniform(-9, 90))
        for h in rng.choices(range(200), k=4000)
    ]
    origins = [rng.randrange(170) + rng.choice([0, 0, 0.5]) for _ in range(40)]
    log = [row for origin in origins for row in forecast(origin, rng.uniform(1, 2))]
    add_files(data, meter_readings=readings, prediction_log=log)
    assert_same_rows(
        monitor.stream_monitor(spark, data), run_sql(data, monitor_sql.STREAM_MONITOR)
    )


def test_retraining_reads_only_bucket_of_triggered_property(
    spark, data, out, monkeypatch
):
    scanned_files = []
    original_train = monitor.train_as_of

    def train_spy(readings, *args):
        scanned_files.extend(readings.inputFiles())
        return original_train(readings, *args)

    monkeypatch.setattr(monitor, "train_as_of", train_spy)
    readings = measured(range(-100, 49)) + [
        reading(0, 1.0, property_id) for property_id in range(2, 400)
    ]
    add_files(
        data,
        meter_readings=readings,
        prediction_log=forecast(0, 2.0) + forecast(24, 2.0),
    )
    assert column_values(
        monitor.stream_retrain(spark, data, out, complete=True), "n_train"
    ) == [77]
    stored_files = (
        ReadingHistory(spark, f"{out}/monitor_input").table.read().inputFiles()
    )
    assert (len(scanned_files), len(stored_files)) == (1, N_BUCKETS)


def test_follow_mode_evaluates_after_both_streams_advance(spark, data, out):
    add_files(
        data, meter_readings=measured(range(1, 30)), prediction_log=forecast(0, 1.0)
    )
    live_monitor = monitor.Monitor(Workspace(spark, data, out), out, follow=True)
    sources = (
        stream_input(spark, data, name) for name in ("meter_readings", "prediction_log")
    )
    queries = live_monitor.start_ordering(*sources), live_monitor.start_judging()
    try:
        add_files(data, prediction_log=forecast(24, 1.0))
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert column_values(live_monitor.decisions(), "origin") == [hour(0)]


def test_lateness_cannot_be_negative(spark, data, out):
    with pytest.raises(ValueError, match="lateness"):
        monitor.stream_monitor(spark, data, out, lateness_hours=-1)
