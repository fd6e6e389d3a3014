"""Test that served-forecast gauges persist across restarts and feed the dashboard and alerts."""

from operator import itemgetter

from metercast.plans.dashboards import forecast_health_dashboard
from metercast.streaming.gauges import stream_error_alerts
from metercast.streaming.monitor import late_forecasts
from metercast.streaming.served import monitor_served_forecasts
from tests.compare import column_values, to_records
from tests.tables import add_files, forecast, hour, model, outlook, reading, request


def levels(samples):
    """Return the MAE, MAPE and retrain count for each timestamp."""
    by_time = {}
    for row in sorted(to_records(samples), key=itemgetter("metric_name")):
        assert row["instance"] == "1"
        by_time.setdefault(row["ts"], []).append(row["sample_value"])
    return by_time


def test_gauges_start_at_zero_and_persist_across_restart(
    spark, data, out, crash_before
):
    add_files(
        data,
        forecast_models=[model(1, base_level=1.0)],
        temp_outlooks=outlook(0) + outlook(24) + outlook(30),
        meter_readings=[reading(h, 2.0) for h in range(-30, 50)],
        forecast_requests=[
            request(1, 0),
            request(2, 24),
            request(3, 24),
            request(4, 30),
        ],
        prediction_log=forecast(-24, 9.0),
    )
    with crash_before("gauge_levels"):
        monitor_served_forecasts(spark, data, out)
    add_files(
        data, meter_readings=[reading(h, 4.0) | {"seq": 100 + h} for h in range(50, 60)]
    )
    samples = monitor_served_forecasts(spark, data, out, complete=True)
    # The last forecast has only six pairs after the advanced cursor, so the gauges are unchanged.
    assert levels(samples) == {
        hour(24): [0, 0, 0],
        hour(48): [1, 50, 1],
        hour(54): [1, 50, 1],
    }

    panels = to_records(
        forecast_health_dashboard(spark, data, out).where("instance = '1'")
    )
    assert {row["tick"]: row["mae_band"] for row in panels}[hour(54)] == "red"
    alerts = stream_error_alerts(spark, data, out)
    assert column_values(alerts, "pending_at", by="pending_at") == [hour(48), hour(54)]


def test_samples_are_deduplicated_by_timestamp_keeping_latest_origin(spark, data):
    add_files(
        data,
        forecast_models=[
            model(1, base_level=1.0),
            model(2, 1, 2, published=6, base_level=1.5),
        ],
        temp_outlooks=outlook(0) + outlook(12),
        meter_readings=[reading(h, 2.0, arrives=40) for h in range(-30, 40)],
        forecast_requests=[request(1, 12), request(2, 0, received=13)],
    )
    assert levels(monitor_served_forecasts(spark, data)) == {hour(40): [0.5, 25, 1]}


def write_four_days(data):
    return add_files(
        data,
        forecast_models=[model(1, base_level=1.0)],
        temp_outlooks=[row for issued in range(0, 121, 24) for row in outlook(issued)],
        meter_readings=[reading(h, 2.0) for h in range(-30, 200)],
    )


def test_out_of_order_requests_across_runs_match_single_run(spark, data, out):
    write_four_days(data)
    for origins in ([72, 24], [0], [48]):
        add_files(
            data, forecast_requests=[request(origin, origin) for origin in origins]
        )
        samples = monitor_served_forecasts(spark, data, out, complete=48 in origins)
    later_samples = {hour(24 * day + 24): [1, 50, day] for day in (1, 2, 3)}
    assert levels(samples) == {hour(24): [0, 0, 0]} | later_samples
    assert to_records(late_forecasts(spark, out)) == []


def test_request_is_processed_within_allowed_lateness_or_reported_late(
    spark, data, out
):
    def run_monitor(*origins):
        add_files(
            data, forecast_requests=[request(origin, origin) for origin in origins]
        )
        return levels(monitor_served_forecasts(spark, data, out, lateness_hours=30))

    write_four_days(data)
    assert run_monitor(24, 72) == {hour(48): [0, 0, 0]}
    assert run_monitor(0, 48, 120) == {
        hour(48): [0, 0, 0],
        hour(72): [1, 50, 1],
        hour(96): [1, 50, 2],
    }
    assert to_records(late_forecasts(spark, out)) == [
        {"property_id": 1, "origin": hour(0)}
    ]
