"""Chained streaming queries that serve forecasts, evaluate them and publish the gauges."""

import math

from pyspark.sql import DataFrame, SparkSession

from metercast.functions import clock
from metercast.functions.labels import label
from metercast.session import resolve_output_folder
from metercast.settings import DEFAULT_RULE, HORIZON, RetrainRule
from metercast.sources.inputs import stream_input
from metercast.stores.gauges import GaugeStore
from metercast.stores.workspace import Workspace, monitor_folders
from metercast.streaming.forecasts import start_serving
from metercast.streaming.monitor import Monitor


def monitor_served_forecasts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    follow: bool = False,
    rule: RetrainRule = DEFAULT_RULE,
    complete: bool = False,
    lateness_hours: float = math.inf,
) -> DataFrame:
    """Serve forecasts, evaluate them as readings arrive, and publish the monitor's gauges.

    Whenever a property is evaluated, its ``model_mae``, ``model_mape`` and ``retrain_total`` are
    sampled for the dashboard and alerts. No models are retrained, and the input log is ignored.

    Requests are served immediately, but they can target any origin and a decision depends on all
    earlier forecasts. Each decision therefore waits until the input has advanced ``lateness_hours``
    past it or is marked ``complete``. The default lateness is unbounded, so the samples don't
    depend on request order. With ``follow`` the input is never complete, so the default is one day.
    A run without ``output_dir`` can't be resumed and is always complete.
    """
    workspace = Workspace(
        spark, data_dir, resolve_output_folder(spark, output_dir, "monitor-served")
    )
    requests = stream_input(spark, data_dir, "forecast_requests")
    readings = stream_input(spark, data_dir, "meter_readings")
    folder = monitor_folders(workspace.folder).served
    allowed_lateness = (
        HORIZON if follow and math.isinf(lateness_hours) else lateness_hours
    )
    monitor = Monitor(workspace, folder, rule, follow, allowed_lateness)

    # A later origin supersedes an earlier one, regardless of request order.
    log = workspace.forecasts.log.stream().withColumn("seq", clock.to_micros("origin"))
    serving_query = start_serving(requests, data_dir, workspace.folder, follow)
    monitor.run([readings, log], complete or not output_dir, upstream=[serving_query])
    samples = GaugeStore(spark, folder).samples.read()
    return samples.select(
        label("instance").alias("instance"), "metric_name", "ts", "sample_value"
    )
