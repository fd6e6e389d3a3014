"""Test that properties in the same shard share a monitor state row but remain independent."""

from metercast.stores import history
from metercast.streaming import monitor, monitor_sql
from tests.compare import assert_same_rows, run_sql
from tests.tables import add_files, forecast, reading


def test_idle_property_retains_state_when_its_shard_is_updated(
    spark, data, out, monkeypatch
):
    monkeypatch.setattr(history, "N_SHELVES", history.N_BUCKETS)
    for day, property_ids in enumerate([range(80), range(0, 80, 2), range(80)]):
        hours = range(24 * day + 1, 24 * day + 25)
        readings = [
            reading(h, 1.0, property_id) for h in hours for property_id in property_ids
        ]
        log = [
            row
            for property_id in property_ids
            for row in forecast(24 * day, 1.0 + property_id % 3, property_id)
        ]
        add_files(data, meter_readings=readings, prediction_log=log)
        decisions = monitor.stream_monitor(spark, data, out, complete=day == 2)
    assert_same_rows(decisions, run_sql(data, monitor_sql.STREAM_MONITOR))
    state = spark.read.format("statestore").load(f"{out}/progress/judge")
    assert 0 < state.count() <= history.N_SHELVES
