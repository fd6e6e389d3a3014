"""Test gauges, counters and alerts on synthetic samples."""

from datetime import timedelta

import pytest

from metercast.operators.dashboards import MEMORY_USAGE, RECEIVED, WORKING_SET
from metercast.plans import dashboards, metrics
from tests.compare import column_values
from tests.tables import START, add_files, sample


def second(n):
    return START + timedelta(seconds=n)


def test_counter_reset_adds_new_value_to_increase(spark, data):
    samples = [
        sample(30 + 15 * i, "x_total", value)
        for i, value in enumerate([0.0, 30.0, 10.0])
    ]
    rates = metrics.counter_rates(spark, add_files(data, metric_samples=samples))
    assert {(row.increase, row.rate) for row in rates.collect()} == {(40, 4 / 3)}


def test_sample_is_held_until_stale_at_five_minutes(spark, data):
    add_files(data, metric_samples=[sample(0, "early", 1.0), sample(999, "late", 1.0)])
    ticks = column_values(metrics.sample_and_hold(spark, data), "tick", by="tick")
    assert ticks == [second(15 * i) for i in range(20)]


@pytest.mark.parametrize(("drops_at", "firing_at"), [(60, None), (61, second(60))])
def test_alert_fires_after_pending_for_one_minute(spark, data, drops_at, firing_at):
    usage = [
        sample(t, MEMORY_USAGE, used)
        for t, used in [(0, 2.0), (drops_at, 1.0), (99, 0.0)]
    ]
    (alert,) = dashboards.memory_alert(
        spark, add_files(data, metric_samples=usage)
    ).collect()
    assert (alert.pending_at, alert.firing_at, alert.ongoing) == (
        START,
        firing_at,
        False,
    )


def test_dashboard_supports_node_filter_and_custom_rate_window(spark, data):
    pod_labels = {"image": "i", "name": "k8s_a"}
    add_files(
        data,
        metric_samples=[
            sample(
                t,
                name,
                2.0 * t,
                pod_name=node,
                kubernetes_io_hostname=node,
                **pod_labels
            )
            for node in ("n1", "n10")
            for name in (WORKING_SET, RECEIVED)
            for t in (30, 120)
        ],
    )
    usage = dashboards.pod_usage_dashboard(spark, data, nodes="n.", rate_minutes=2)
    rows = usage.select("tick", "pod_name", "memory_bytes", "received").collect()
    assert sorted(rows) == [(second(60), "n1", 60, None), (second(120), "n1", 240, 2)]
