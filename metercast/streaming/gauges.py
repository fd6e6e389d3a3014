"""Streaming windows and alerts over the forecast monitors' metrics, recomputed on late samples.

With an ``output_dir``, both jobs also consume the metrics published by that folder's monitors.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    create_map,
    explode,
    least,
    lit,
    sequence,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from metercast.functions import clock
from metercast.functions.labels import label
from metercast.functions.numbers import floor_div
from metercast.operators import telemetry
from metercast.operators.dashboards import MODEL_MAE, MODEL_MAPE, RETRAINS
from metercast.operators.joins import skew_aware_join
from metercast.operators.telemetry import (
    MAX_AGE,
    SCRAPE_INTERVAL,
    SERIES_KEY,
    metric_value,
)
from metercast.session import run_concurrently, materialize, resolve_output_folder
from metercast.settings import DEFAULT_RULE, RetrainRule
from metercast.sources.inputs import stream_input
from metercast.sources.tables import Table
from metercast.stores.workspace import Workspace
from metercast.streaming.batches import read_matching_partitions, start_foreach_batch

WINDOW_MINUTES = 5

_BY_HOUR = ("hour", 1)

SAMPLES_SCHEMA = (
    "series_hi bigint, series_lo bigint, metric_name string, instance string, time bigint, "
    "value double, hour bigint"
)
WINDOWS_SCHEMA = (
    "instance string, window_start timestamp_ntz, n_samples bigint, last_mae double, "
    "last_mape double, retrains double"
)
ALERTS_SCHEMA = (
    "instance string, pending_at timestamp_ntz, firing_at timestamp_ntz, last_tick timestamp_ntz, "
    "peak_mape double, withdrawn boolean"
)


def _stream_samples(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    if output_dir is None:
        return stream_input(spark, data_dir, "metric_samples")
    return Workspace(spark, data_dir, output_dir).stream_metric_samples()


def _distinct_points(samples: DataFrame) -> DataFrame:
    return (
        telemetry.points(samples, instance=label("instance"))
        .groupBy(*SERIES_KEY, "metric_name", "instance", "time")
        .agg(F.max("value").alias("value"))
        .withColumn("hour", floor_div("time", clock.HOUR))
    )


class MetricWindows:
    """Stores the monitors' ``samples`` and aggregates them into ``windows`` sliding by a minute."""

    def __init__(self, spark: SparkSession, folder: str):
        self.samples = Table(
            spark, f"{folder}/window_samples", SAMPLES_SCHEMA, period=_BY_HOUR
        )
        self.windows = Table(
            spark,
            f"{folder}/metric_windows",
            WINDOWS_SCHEMA,
            ["instance", "window_start"],
        )

    def update(self, batch: DataFrame, token: str) -> None:
        """Append a micro-batch of monitor samples and recompute the affected windows."""
        instance_labels = create_map(lit("instance"), label("instance"))
        self.samples.append(
            _distinct_points(batch.withColumn("labels", instance_labels)), token
        )
        if not self.windows.n_writes():
            self.windows.append(_sliding_windows(self.samples.read()), token)
            return

        minute, span = col("minute"), WINDOW_MINUTES - 1
        affected = materialize(
            self.samples.read_write(token)
            .select("instance", floor_div("time", clock.MINUTE).alias("minute"))
            .select(
                "instance", explode(sequence(minute - span, minute)).alias("minute")
            )
            .distinct()
            .withColumn("window_start", clock.from_micros(minute * clock.MINUTE))
        )
        hours = explode(array(floor_div(minute, 60), floor_div(minute + span, 60)))
        samples = read_matching_partitions(
            self.samples, affected.select(hours.alias("hour"))
        )
        recomputed = _sliding_windows(samples).join(
            affected, list(self.windows.keys), "left_semi"
        )
        self.windows.append(recomputed, token)


def _sliding_windows(points: DataFrame) -> DataFrame:
    # Summaries cover (start, end]; shifting samples one microsecond later gives [start, end).
    shifted = points.drop("hour").withColumn("time", col("time") + 1)
    start = clock.add_micros("tick", -WINDOW_MINUTES * clock.MINUTE)

    def max_for_metric(metric, column):
        return F.max(when(col("metric_name") == metric, col(column)))

    return (
        telemetry.window_summaries(shifted, clock.MINUTE, [WINDOW_MINUTES])
        .groupBy("instance", start.alias("window_start"))
        .agg(
            F.sum("n_samples").alias("n_samples"),
            max_for_metric(MODEL_MAE, "last_value").alias("last_mae"),
            max_for_metric(MODEL_MAPE, "last_value").alias("last_mape"),
            max_for_metric(RETRAINS, "increase").alias("retrains"),
        )
    )


def start_windows(
    samples: DataFrame, folder: str, follow: bool = False
) -> StreamingQuery:
    """Start the streaming query that updates the :class:`MetricWindows` in ``folder``."""
    monitor_samples = telemetry.filter_by_metric_names(
        samples, MODEL_MAE, MODEL_MAPE, RETRAINS
    )
    update = MetricWindows(samples.sparkSession, folder).update
    return start_foreach_batch(monitor_samples, update, folder, "windows", follow)


def stream_metric_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Publish each monitor's latest gauges and retrain count per sliding five-minute window."""
    folder = resolve_output_folder(spark, output_dir, "stream-windows")
    start_windows(
        _stream_samples(spark, data_dir, output_dir), folder, follow
    ).awaitTermination()
    return MetricWindows(spark, folder).windows.read()


class ErrorAlerts:
    """Stores gauge ``samples``, the last batch's time range (``reach``) and the ``alerts``.

    A late sample can split, merge or cancel alerts. Invalidated alerts are marked ``withdrawn``.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rule: RetrainRule = DEFAULT_RULE
    ):
        self.spark, self.rule = spark, rule
        self.samples = Table(
            spark, f"{folder}/alert_samples", SAMPLES_SCHEMA, period=_BY_HOUR
        )
        self.reach = Table(
            spark, f"{folder}/alert_reach", "earliest bigint, latest bigint"
        )
        self.alerts = Table(
            spark, f"{folder}/error_alerts", ALERTS_SCHEMA, ["instance", "pending_at"]
        )

    def current(self) -> DataFrame:
        """Return all pending, firing and resolved alerts that have not been withdrawn."""
        return self.alerts.read().where(~col("withdrawn")).drop("withdrawn")

    def update(self, batch: DataFrame, token: str) -> None:
        """Append a micro-batch of metric samples and re-evaluate the ticks it can affect."""
        gauges = _distinct_points(
            telemetry.filter_by_metric_names(batch, MODEL_MAE, MODEL_MAPE)
        )
        run_concurrently(
            self.spark,
            lambda: self.samples.append(gauges, token),
            lambda: self.reach.replace(self._extended_reach(batch), token),
        )
        since, end = self.reach.read().first()
        if end is None:
            return
        if not self.alerts.n_writes():
            all_samples = self.samples.read().withColumn("start", lit(since))
            self.alerts.append(self._evaluate(all_samples, end), token)
            return

        is_affected = clock.to_micros("last_tick") >= since - SCRAPE_INTERVAL
        affected = materialize(self.current().where(is_affected))
        starts = affected.groupBy("instance").agg(
            F.min(clock.to_micros("pending_at")).alias("start")
        )
        (earliest,) = starts.agg(least(F.min("start"), lit(since))).first()
        recent = self.samples.read(
            range((earliest - MAX_AGE) // clock.HOUR, end // clock.HOUR + 1)
        )
        samples_in_range = (
            skew_aware_join(recent, starts, ["instance"], "left")
            .withColumn("start", least("start", lit(since)))
            .where(col("time") > col("start") - MAX_AGE)
        )
        updated = materialize(self._evaluate(samples_in_range, end))
        stale = affected.join(updated, list(self.alerts.keys), "left_anti")
        self.alerts.append(
            updated.unionByName(stale.withColumn("withdrawn", lit(True))), token
        )

    def _extended_reach(self, batch: DataFrame) -> DataFrame:
        """Return the time range spanning the batch's samples and the previous evaluation's end."""
        times = batch.select(clock.to_micros("ts").alias("latest"))
        return times.unionByName(self.reach.read().select("latest")).agg(
            F.min("latest").alias("earliest"), F.max("latest").alias("latest")
        )

    def _evaluate(self, points: DataFrame, end: int) -> DataFrame:
        """Compute alerts over the ticks from each instance's ``start`` to ``end``."""
        mae = F.sum(metric_value(MODEL_MAE))
        mape = F.sum(metric_value(MODEL_MAPE))
        breaches = (
            telemetry.forward_fill_to_ticks(
                points.drop("hour"), SCRAPE_INTERVAL, clock.from_micros(end)
            )
            .where(col("tick") >= clock.from_micros(col("start")))
            .groupBy("instance", "tick")
            .agg(self.rule.breached(mae, mape).alias("breached"), mape.alias("value"))
            .where("breached")
        )
        alerts = telemetry.alerts(breaches, ["instance"]).withColumnRenamed(
            "peak", "peak_mape"
        )
        return alerts.withColumn("withdrawn", lit(False))


def start_alerts(
    samples: DataFrame,
    folder: str,
    follow: bool = False,
    rule: RetrainRule = DEFAULT_RULE,
) -> StreamingQuery:
    """Start the streaming query that updates the :class:`ErrorAlerts` in ``folder``."""
    update = ErrorAlerts(samples.sparkSession, folder, rule).update
    return start_foreach_batch(samples, update, folder, "alerts", follow)


def stream_error_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    follow: bool = False,
    rule: RetrainRule = DEFAULT_RULE,
) -> DataFrame:
    """Raise an alert when a monitor's gauges stay above both error thresholds for a minute."""
    folder = resolve_output_folder(spark, output_dir, "stream-alerts")
    start_alerts(
        _stream_samples(spark, data_dir, output_dir), folder, follow, rule
    ).awaitTermination()
    return ErrorAlerts(spark, folder).current()
