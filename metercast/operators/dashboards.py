"""Time-series queries for the monitoring dashboard panels."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    create_map,
    desc,
    inline,
    last,
    lead,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)

from metercast.functions.clock import floor_time
from metercast.functions.labels import label, label_matches
from metercast.functions.numbers import threshold_band
from metercast.operators import telemetry
from metercast.operators.drift import BASELINE_ROLE, CURRENT_ROLE
from metercast.operators.ordering import number_all
from metercast.operators.telemetry import (
    SCRAPE_INTERVAL,
    resample_to_ticks,
    metric_value,
)
from metercast.settings import DEFAULT_RULE, RetrainRule

# Metric names exported by nodes, forecast monitors and drift monitors.
WORKING_SET = "container_memory_working_set_bytes"
MEMORY_USAGE = "container_memory_usage_bytes"
CPU_SECONDS = "container_cpu_usage_seconds_total"
RECEIVED = "container_network_receive_bytes_total"
TRANSMITTED = "container_network_transmit_bytes_total"
MODEL_MAE = "model_mae"
MODEL_MAPE = "model_mape"
RETRAINS = "retrain_total"
DATASET_DRIFT = "data_drift:dataset_drift"
TARGET_COUNT = "num_target_drift:count"
TARGET_DRIFT = "num_target_drift:drift"

# Maps each resource to its (usage, capacity) metrics.
RESOURCES = {
    "memory": (WORKING_SET, "machine_memory_bytes"),
    "cpu": (CPU_SECONDS, "machine_cpu_cores"),
    "filesystem": ("container_fs_usage_bytes", "container_fs_limit_bytes"),
}
USAGE_BANDS = ((65, "orange"), (90, "red"))

# The source metric of each data drift panel, and the thresholds at which panels turn red.
DRIFT_PANELS = {
    "dataset_drift": DATASET_DRIFT,
    "share_drifted_features": "data_drift:share_drifted_features",
    "n_drifted_features": "data_drift:n_drifted_features",
    "p_value": "data_drift:p_value",
    "reference_hash": "reference_dataset_hash",
}
DRIFT_LIMITS = {"dataset_drift": 1, "share_drifted_features": 0.8}

NODE_LABEL = "kubernetes_io_hostname"


def is_whole_node() -> Column:
    """Return whether a container series is the root cgroup, which covers the whole node."""
    return label("id") == "/"


def is_pod_container() -> Column:
    """Return whether a series belongs to a pod container."""
    return (label("image") != "") & label_matches("name", "k8s_.*")


def _node_filter(node_pattern: str | None) -> Column:
    return (
        lit(True) if node_pattern is None else label_matches(NODE_LABEL, node_pattern)
    )


def _pod_metrics_at_ticks(
    samples: DataFrame, node_pattern: str | None, **counters
) -> DataFrame:
    series_filter = is_pod_container() & _node_filter(node_pattern)
    return resample_to_ticks(
        samples,
        [WORKING_SET],
        only=series_filter,
        pod_name=label("pod_name"),
        **counters,
    )


def _lookup(mapping: Mapping, key_col: str) -> Column:
    return coalesce(
        *(when(col(key_col) == name, value) for name, value in mapping.items())
    )


def _aggregate_with_total(
    values: DataFrame, dimension: str, **aggregates: Column
) -> DataFrame:
    """Aggregate by tick and ``dimension``, adding a total row per tick with scope ``all``."""
    scope = when(col(dimension).isNull(), "all").otherwise(dimension)
    return (
        values.groupingSets([["tick", dimension], ["tick"]], "tick", dimension)
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        .select("tick", scope.alias("scope"), dimension, *aggregates)
        .fillna("", [dimension])
    )


def forecast_health(samples: DataFrame, rule: RetrainRule = DEFAULT_RULE) -> DataFrame:
    """Return error gauges and retrain counts; errors at or above a retrain threshold are red."""
    metrics = {MODEL_MAE: "mae", MODEL_MAPE: "mape", RETRAINS: "retrains"}
    values = resample_to_ticks(
        samples, list(metrics), step=SCRAPE_INTERVAL, instance=label("instance")
    )
    sums = {name: F.sum(metric_value(metric)) for metric, name in metrics.items()}
    return _aggregate_with_total(values, "instance", **sums).withColumns(
        {
            "mae_band": threshold_band("mae", "green", [(rule.max_mae, "red")]),
            "mape_band": threshold_band("mape", "green", [(rule.max_mape, "red")]),
        }
    )


def gauge_levels(decisions: DataFrame, previous_levels: DataFrame) -> DataFrame:
    """Return the latest decision per property and ``judged_at``, forward-filling error metrics.

    The fill is seeded from ``previous_levels``, which holds each property's last row from an
    earlier call. Metrics with no earlier value default to 0.
    """
    window = Window.partitionBy("property_id").orderBy("is_new", "origin")
    filled_errors = {
        name: last(name, ignorenulls=True).over(window) for name in ("mae", "mape")
    }
    is_last = ~lead("judged_at").over(window).eqNullSafe(col("judged_at"))
    return (
        decisions.select(*previous_levels.columns, lit(True).alias("is_new"))
        .union(previous_levels.withColumn("is_new", lit(False)))
        .withColumns(filled_errors | {"is_last": is_last})
        .where("is_new AND is_last")
        .select(*previous_levels.columns)
        .fillna(0, list(filled_errors))
    )


def verdicts_to_metric_samples(verdicts: DataFrame, time_col: str) -> DataFrame:
    """Unpivot each property's ``mae``, ``mape`` and ``n_retrains`` into ``metric_samples`` rows."""
    metrics = {MODEL_MAE: "mae", MODEL_MAPE: "mape", RETRAINS: "n_retrains"}
    values = [
        col(column).cast("double").alias(name) for name, column in metrics.items()
    ]
    return (
        verdicts.unpivot(
            ["property_id", time_col], values, "metric_name", "sample_value"
        )
        .dropna()
        .select(
            time_col,
            "metric_name",
            create_map(lit("instance"), col("property_id").cast("string")),
            "sample_value",
            time_col,
        )
        .toDF("ts", "metric_name", "labels", "sample_value", "received_at")
    )


def machine_usage(
    samples: DataFrame,
    rate_minutes: int = 1,
    node_pattern: str | None = None,
    **group_by: Column
) -> DataFrame:
    """Return node resource usage and capacity, in total or by the ``group_by`` labels."""
    resource_by_metric = {
        metric: name for name, metrics in RESOURCES.items() for metric in metrics
    }
    usage_metrics, capacity_metrics = zip(*RESOURCES.values(), strict=True)
    series_filter = (
        ~col("metric_name").startswith("container_") | is_whole_node()
    ) & _node_filter(node_pattern)
    gauges = [metric for metric in resource_by_metric if metric != CPU_SECONDS]
    return (
        resample_to_ticks(
            samples,
            gauges,
            [CPU_SECONDS],
            rate_ticks=rate_minutes,
            only=series_filter,
            **group_by,
        )
        .groupBy(
            "tick",
            *group_by,
            _lookup(resource_by_metric, "metric_name").alias("resource"),
        )
        .agg(
            F.sum(metric_value(*usage_metrics)).alias("used"),
            F.sum(metric_value(*capacity_metrics)).alias("total"),
        )
        .withColumn("pct", try_divide(100 * col("used"), "total"))
        .withColumn("band", threshold_band("pct", "green", USAGE_BANDS))
    )


def _traffic_aggregates() -> dict[str, Column]:
    """Return traffic sums in bytes per second. ``sent`` is negated to plot below the axis."""
    return {
        "received": F.sum(metric_value(RECEIVED)),
        "sent": 0.0 - F.sum(metric_value(TRANSMITTED)),
    }


def pod_usage(
    samples: DataFrame, node_pattern: str | None = None, rate_minutes: int = 1
) -> DataFrame:
    """Return memory usage, CPU cores and network traffic per pod and tick."""
    counters = [CPU_SECONDS, RECEIVED, TRANSMITTED]
    return (
        _pod_metrics_at_ticks(
            samples, node_pattern, counters=counters, rate_ticks=rate_minutes
        )
        .groupBy("tick", "pod_name")
        .agg(
            F.sum(metric_value(WORKING_SET)).alias("memory_bytes"),
            F.sum(metric_value(CPU_SECONDS)).alias("cpu_cores"),
            *(
                aggregate.alias(name)
                for name, aggregate in _traffic_aggregates().items()
            ),
        )
    )


def network_traffic(
    samples: DataFrame, rate_minutes: int = 1, node_pattern: str | None = None
) -> DataFrame:
    """Return network traffic per node and in total."""
    rates = resample_to_ticks(
        samples,
        counters=[RECEIVED, TRANSMITTED],
        rate_ticks=rate_minutes,
        only=_node_filter(node_pattern),
        node=label(NODE_LABEL),
    )
    return _aggregate_with_total(rates, "node", **_traffic_aggregates())


def pod_memory_ranking(
    samples: DataFrame, node_pattern: str | None = None
) -> DataFrame:
    """Rank pods by their latest memory usage, including pods that have since stopped."""
    pods = (
        _pod_metrics_at_ticks(samples, node_pattern)
        .groupBy("pod_name", "tick")
        .agg(F.sum("value").alias("bytes"))
        .groupBy("pod_name")
        .agg(
            avg("bytes").alias("avg_bytes"),
            max_by("bytes", "tick").alias("last_bytes"),
            F.max("tick").alias("last_tick"),
        )
    )
    return number_all(pods, [desc("last_bytes"), "pod_name"], "place").select(
        "pod_name", "place", "avg_bytes", "last_bytes", "last_tick"
    )


def data_drift(samples: DataFrame) -> DataFrame:
    """Return each model's drift panels, deriving ``n_features`` from drifted count and share."""
    legend = when(
        col("metric_name") == DRIFT_PANELS["p_value"], label("feature")
    ).otherwise("")
    count = col("n_drifted_features")
    share = col("share_drifted_features")

    def build_panel(name, value, is_present):
        return when(
            is_present, struct(lit(name).alias("panel"), value.alias("panel_value"))
        )

    panels = array(
        *(build_panel(name, col(name), col(name).isNotNull()) for name in DRIFT_PANELS),
        build_panel(
            "n_features",
            try_divide(count, share),
            count.isNotNull() & share.isNotNull(),
        ),
    )
    bands = {
        name: threshold_band("panel_value", "green", [(threshold, "red")])
        for name, threshold in DRIFT_LIMITS.items()
    }
    return (
        resample_to_ticks(
            samples,
            [*DRIFT_PANELS.values()],
            model_name=label("model_name"),
            legend=legend,
        )
        .groupBy("tick", "model_name", "legend")
        .agg(
            *(
                F.sum(metric_value(metric)).alias(name)
                for name, metric in DRIFT_PANELS.items()
            )
        )
        .select("tick", "model_name", "legend", inline(array_compact(panels)))
        .select("tick", "model_name", "panel", "legend", "panel_value")
        .withColumn("band", _lookup(bands, "panel"))
    )


def target_drift(samples: DataFrame) -> DataFrame:
    """Return each model's dataset sizes and its target and prediction drift p-values."""
    panel_selectors = {
        "reference_rows": (TARGET_COUNT, "dataset", BASELINE_ROLE),
        "current_rows": (TARGET_COUNT, "dataset", CURRENT_ROLE),
        "target_p": (TARGET_DRIFT, "kind", "target"),
        "prediction_p": (TARGET_DRIFT, "kind", "prediction"),
    }
    panel = coalesce(
        *(
            when((col("metric_name") == metric) & (label(key) == value), name)
            for name, (metric, key, value) in panel_selectors.items()
        )
    )
    values = resample_to_ticks(
        samples,
        [TARGET_COUNT, TARGET_DRIFT],
        only=panel.isNotNull(),
        model_name=label("model_name"),
        panel=panel,
    )
    return values.groupBy("tick", "model_name").agg(
        *(
            F.max(when(col("panel") == name, col("value"))).alias(name)
            for name in panel_selectors
        )
    )


def drift_timeline(samples: DataFrame) -> DataFrame:
    """Collapse each model's drift flag into contiguous intervals of constant state."""
    states = (
        telemetry.points(
            telemetry.filter_by_metric_names(samples, DATASET_DRIFT),
            model_name=label("model_name"),
        )
        .groupBy("model_name", "time")
        .agg(F.max("value").alias("value"))
        .withColumn("state", col("value") >= DRIFT_LIMITS["dataset_drift"])
    )
    return telemetry.runs(states, ["model_name"]).select(
        "model_name",
        col("first_time").alias("start_ts"),
        coalesce("next_time", "last_time").alias("end_ts"),
        col("state").alias("drifted"),
        col("n_points").alias("n_samples"),
    )


def memory_alerts(samples: DataFrame, limit_bytes: float = 1.0) -> DataFrame:
    """Return the intervals in which total container memory usage exceeded ``limit_bytes``."""
    breaches = (
        resample_to_ticks(samples, [MEMORY_USAGE], step=SCRAPE_INTERVAL)
        .groupBy("tick")
        .agg(F.sum("value").alias("value"))
        .where(col("value") > limit_bytes)
    )
    return (
        telemetry.alerts(breaches, [])
        .withColumnRenamed("peak", "peak_bytes")
        .withColumn("end", telemetry.latest_time(samples))
        .withColumn("ongoing", col("last_tick") == floor_time("end", SCRAPE_INTERVAL))
        .drop("end")
    )
