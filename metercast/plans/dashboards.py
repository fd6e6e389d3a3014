"""Monitoring dashboards and alerts, computed over the full history of metric samples.

A gauge's value at a tick is its latest sample within a five-minute lookback. Counter rates use a
trailing window of ``rate_minutes``. ``nodes`` is a pattern that filters the nodes to include.
"""

from pyspark.sql import DataFrame, SparkSession

from metercast.functions.labels import label
from metercast.operators import dashboards
from metercast.sources.inputs import read_input
from metercast.stores.workspace import Workspace


def _load_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "metric_samples")


def forecast_health_dashboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return MAE, MAPE, retrain counts and threshold colours, per monitor and overall.

    Values are reported at 15-second intervals. If ``output_dir`` is set, metrics published by the
    monitors in that directory are included.
    """
    if output_dir is None:
        return dashboards.forecast_health(_load_samples(spark, data_dir))
    return dashboards.forecast_health(
        Workspace(spark, data_dir, output_dir).metric_samples()
    )


def cluster_usage_dashboard(
    spark: SparkSession, data_dir: str, rate_minutes: int = 1, nodes: str | None = None
) -> DataFrame:
    """Return the cluster's memory, CPU and filesystem utilisation per minute."""
    return dashboards.machine_usage(_load_samples(spark, data_dir), rate_minutes, nodes)


def node_usage_dashboard(
    spark: SparkSession, data_dir: str, rate_minutes: int = 1, nodes: str | None = None
) -> DataFrame:
    """Return memory, CPU and filesystem usage per node, to find hotspots masked by the total."""
    node = label(dashboards.NODE_LABEL)
    return dashboards.machine_usage(
        _load_samples(spark, data_dir), rate_minutes, nodes, node=node
    )


def pod_usage_dashboard(
    spark: SparkSession, data_dir: str, nodes: str | None = None, rate_minutes: int = 1
) -> DataFrame:
    """Return each pod's memory usage, CPU usage and network traffic per minute."""
    return dashboards.pod_usage(_load_samples(spark, data_dir), nodes, rate_minutes)


def network_pressure(
    spark: SparkSession, data_dir: str, rate_minutes: int = 1, nodes: str | None = None
) -> DataFrame:
    """Return the bytes received and sent per second, for each node and for the cluster."""
    return dashboards.network_traffic(
        _load_samples(spark, data_dir), rate_minutes, nodes
    )


def rank_pods_by_memory(
    spark: SparkSession, data_dir: str, nodes: str | None = None
) -> DataFrame:
    """Rank pods by their latest memory usage, and include their average usage."""
    return dashboards.pod_memory_ranking(_load_samples(spark, data_dir), nodes)


def data_drift_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data drift panel values for each monitored model per minute."""
    return dashboards.data_drift(_load_samples(spark, data_dir))


def target_drift_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each monitored model's dataset sizes and target drift p-values per minute."""
    return dashboards.target_drift(_load_samples(spark, data_dir))


def drift_state_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each model's consecutive samples with the same drift flag into intervals."""
    return dashboards.drift_timeline(_load_samples(spark, data_dir))


def memory_alert(
    spark: SparkSession, data_dir: str, limit_bytes: float = 1.0
) -> DataFrame:
    """Return the pending, firing and end times of each memory alert."""
    return dashboards.memory_alerts(_load_samples(spark, data_dir), limit_bytes)
