"""The stateful streaming forecast monitor and the retraining triggered by its decisions.

A forecast is evaluated as of the time its ground truth arrived. The first query orders all input by
time and packs it into events. The second maintains per-property state and emits decisions, which
are final and independent of batch boundaries. Gauges and retraining run as downstream queries.
"""

import warnings
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, col, lit, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from metercast.functions import clock
from metercast.operators.ordering import running_sums
from metercast.operators.training import train_as_of
from metercast.session import materialize, resolve_output_folder
from metercast.settings import DEFAULT_RULE, RetrainRule
from metercast.sources import folders
from metercast.sources.inputs import stream_input
from metercast.sources.literals import empty_frame
from metercast.sources.tables import Table
from metercast.stores.gauges import GaugeStore
from metercast.stores.history import property_bucket
from metercast.stores.models import DEFAULT_EXPERIMENT, with_test_results
from metercast.stores.uploads import UploadStore
from metercast.stores.workspace import STORED_SEQ_OFFSET, Workspace, monitor_folders
from metercast.streaming import watch
from metercast.streaming.arrivals import Arrivals
from metercast.streaming.batches import run_stages, start, start_foreach_batch
from metercast.streaming.events import EVENTS_SCHEMA, pack_events
from metercast.streaming.watch import (
    HORIZON_DURATION,
    STATE_SCHEMA,
    Decision,
    Watch,
    unpack,
)

DECISIONS_SCHEMA = (
    "property_id bigint, origin timestamp_ntz, until_time timestamp_ntz, judged_at timestamp_ntz, "
    "n_pairs bigint, mae double, mape double, fired boolean, n_retrains bigint, status string"
)

# A Python call costs several times as much as evaluating one property, so make one per bucket.
_SHELF_STATE = f"owners array<bigint>, watches array<struct<{STATE_SCHEMA}>>"


def decisions_folder(folder: str) -> str:
    """Return the path of a monitor's decisions, an append-only, streamable Parquet table."""
    return f"{folder}/forecast_decisions"


def _update_state(
    rule: RetrainRule,
    grace: int,
    key: tuple,
    chunks: Iterator[pd.DataFrame],
    state: GroupState,
) -> Iterator[pd.DataFrame]:
    # PySpark pads the output DataFrames with empty rows, which triggers a pandas warning.
    warnings.filterwarnings(
        "ignore", "The behavior of DataFrame concatenation", FutureWarning
    )
    states = dict(zip(*state.get)) if state.exists else {}
    events_by_id = defaultdict(list)
    rows = []
    columns = "property_id", "now", "recalled", "is_prediction", "versions"
    for chunk in chunks:
        for property_id, *event in zip(*(chunk[name].tolist() for name in columns)):
            events_by_id[property_id].append(event)
    for property_id, events in events_by_id.items():
        tracker = (
            Watch.from_state(tuple(states[property_id]))
            if property_id in states
            else Watch()
        )
        rows += [
            (*decision, property_id, status)
            for decision, status in _judge(tracker, events, rule, grace)
        ]
        states[property_id] = tracker.to_state()
    state.update((list(states), list(states.values())))
    if rows:
        yield pd.DataFrame(rows, columns=[*Decision._fields, "property_id", "status"])


def _judge(
    tracker: Watch, events: list, rule: RetrainRule, grace: int
) -> list[tuple[Decision, str]]:
    """Apply one property's events to its state and return ``(decision, status)`` pairs."""
    versions_by_kind, now, has_full_history = (
        {False: [], True: []},
        watch.START_OF_TIME,
        False,
    )
    for watermark, is_full_history, is_prediction, versions in events:
        now, has_full_history = (
            max(now, watermark),
            has_full_history or is_full_history is True,
        )
        if versions is not None:
            versions_by_kind[is_prediction].append(versions)
    late = tracker.take_in(
        unpack(versions_by_kind[False]),
        unpack(versions_by_kind[True]),
        has_full_history,
    )
    evaluated = [
        (decision, "judged") for decision in tracker.judge_before(now, rule, grace)
    ]
    skipped = (
        Decision(origin, origin + HORIZON_DURATION, 0, 0, None, None, False, 0)
        for origin in late
    )
    return evaluated + [(decision, "late") for decision in skipped]


@dataclass
class Monitor:
    """A streaming monitor that stores its cursors, decisions and gauges in ``folder``.

    ``lateness_hours`` and ``by_arrival`` are passed to :class:`Arrivals`. Unless ``follow`` is set,
    the queries stop once they have processed all available input.
    """

    workspace: Workspace
    folder: str
    rule: RetrainRule = DEFAULT_RULE
    follow: bool = False
    lateness_hours: float = 0
    by_arrival: bool = False

    def __post_init__(self):
        self.spark, input_folder = self.workspace.spark, f"{self.folder}/monitor_input"
        self.arrivals = Arrivals(
            self.workspace, input_folder, self.lateness_hours, self.by_arrival
        )
        self.events = Table(
            self.spark, f"{input_folder}/events", f"{EVENTS_SCHEMA}, now bigint"
        )

    def run(
        self,
        sources: Sequence[DataFrame],
        complete: bool,
        retrain: bool = False,
        upstream: Sequence[StreamingQuery] = (),
    ) -> None:
        """Monitor streams of readings, log rows and uploads, plus the workspace's ingested lines.

        ``upstream`` lists the running queries that write the data read by ``sources``.
        """
        if complete and not self.follow:
            self.arrivals.announce_complete()
        consumers = (
            [self.start_retraining, self.start_gauges]
            if retrain
            else [self.start_gauges]
        )
        stages = (
            [partial(self.start_ordering, *sources)],
            [self.start_judging],
            consumers,
        )
        run_stages(upstream, stages, self.follow)

    def decisions(self) -> DataFrame:
        """Return the decisions for all forecasts evaluated so far."""
        df = self.spark.read.schema(DECISIONS_SCHEMA).parquet(
            decisions_folder(self.folder)
        )
        return df.where(col("status") == "judged").drop("n_retrains", "status")

    def start_ordering(self, *sources: DataFrame) -> StreamingQuery:
        """Start the query that writes each time slice's events.

        A property's events go into one file so that they land in the same downstream micro-batch.
        """

        def write_events(batch: DataFrame, token: str) -> None:
            time_slice = self.arrivals.release(batch, token)
            events = pack_events(
                time_slice, self.arrivals.history(), watch.GRACE_PERIOD
            )
            timestamped = events.withColumn("now", lit(time_slice.now).cast("long"))
            self.events.replace(timestamped.repartition("property_id"), token)

        input_stream = self.arrivals.stream(*sources)
        return start_foreach_batch(
            input_stream, write_events, self.folder, "order", self.follow
        )

    def start_judging(self) -> StreamingQuery:
        """Evaluate each forecast once and append the decision to :func:`decisions_folder`.

        A forecast that arrives after a later one was evaluated gets the ``status`` ``late``.
        """
        times = {
            n: clock.from_micros(col(n)) for n in ("origin", "until_time", "judged_at")
        }
        times["judged_at"] = when(col("status") == "judged", times["judged_at"])
        decisions = (
            self.events.stream()
            .dropna(subset="property_id")
            .withColumn("shelf", property_bucket())
            .groupBy("shelf")
            .applyInPandasWithState(
                partial(_update_state, self.rule, watch.GRACE_PERIOD),
                DECISIONS_SCHEMA.replace("timestamp_ntz", "bigint"),
                _SHELF_STATE,
                "append",
                GroupStateTimeout.NoTimeout,
            )
            .withColumns(times)
        )
        writer = decisions.writeStream.format("parquet")
        writer = writer.option("path", decisions_folder(self.folder))
        return start(writer, self.folder, "judge", self.follow)

    def start_gauges(self) -> StreamingQuery:
        """Publish a property's error metrics and retrain count whenever it is evaluated.

        Decisions with the same timestamp are emitted together, so each timestamp is sampled once.
        """
        publish = GaugeStore(self.spark, self.folder).publish
        return start_foreach_batch(
            self._verdicts(), publish, self.folder, "gauges", self.follow
        )

    def start_retraining(self) -> StreamingQuery:
        """Train and publish a model for each fired decision, using the readings as of that time."""
        models = self.workspace.models
        holidays = self.workspace.holidays

        def retrain(batch: DataFrame, token: str) -> None:
            triggers = materialize(batch)
            if not triggers.isEmpty():
                runs = train_as_of(
                    self.arrivals.history().of(triggers), triggers, holidays
                )
                models.publish(runs, holidays, DEFAULT_EXPERIMENT, token)

        fired = (
            self._verdicts()
            .where("fired")
            .select("property_id", "until_time", "judged_at")
        )
        return start_foreach_batch(fired, retrain, self.folder, "retrain", self.follow)

    def _verdicts(self) -> DataFrame:
        df = self.spark.readStream.schema(DECISIONS_SCHEMA).parquet(
            decisions_folder(self.folder)
        )
        return df.where(col("status") == "judged")


def _stream_readings_and_log(workspace: Workspace) -> list[DataFrame]:
    """Stream the readings and prediction log, sequencing served forecasts after the input log."""
    spark = workspace.spark
    data_dir = workspace.data_dir
    input_log = stream_input(spark, data_dir, "prediction_log", optional=True)
    served_log = workspace.forecasts.log.stream().select(*input_log.columns)
    log = input_log.union(served_log.withColumn("seq", col("seq") + STORED_SEQ_OFFSET))
    return [stream_input(spark, data_dir, "meter_readings"), log]


def stream_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    follow: bool = False,
    rule: RetrainRule = DEFAULT_RULE,
    complete: bool = False,
    lateness_hours: float = 0.0,
) -> DataFrame:
    """Evaluate each forecast once, after its ground truth arrives, keeping a cursor per property.

    Lines ingested into the folder by any job count as readings. A decision is delayed until both
    readings and forecasts have advanced ``lateness_hours`` past its timestamp, or the input is
    marked ``complete``. A run without ``output_dir`` can't be resumed and is always complete.
    """
    folder = resolve_output_folder(spark, output_dir, "stream-monitor")
    monitor = Monitor(
        Workspace(spark, data_dir, folder), folder, rule, follow, lateness_hours
    )
    monitor.run(_stream_readings_and_log(monitor.workspace), complete or not output_dir)
    return monitor.decisions()


def monitor_uploaded_readings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    follow: bool = False,
    rule: RetrainRule = DEFAULT_RULE,
    complete: bool = False,
    lateness_hours: float = 0.0,
) -> DataFrame:
    """Ingest readings files as they are uploaded and evaluate pending forecasts against them.

    Each valid line becomes a reading with its file's arrival time, and the latest arrival for each
    hour is used. An upload can therefore complete a forecast's ground truth or correct any hour,
    but never changes an earlier decision. ``n_uploaded`` counts the property's lines received by
    evaluation time. Otherwise behaves like ``stream_monitor``.
    """
    workspace = Workspace(
        spark, data_dir, resolve_output_folder(spark, output_dir, "monitor-uploads")
    )
    folder = monitor_folders(workspace.folder).uploads
    monitor = Monitor(workspace, folder, rule, follow, lateness_hours, by_arrival=True)
    uploads = stream_input(spark, data_dir, "csv_uploads")
    monitor.run(
        [*_stream_readings_and_log(workspace), uploads], complete or not output_dir
    )

    decisions = monitor.decisions()
    lines = UploadStore(spark, workspace.folder).readings.read()
    counts = lines.groupBy("property_id", col("uploaded_at").alias("judged_at")).count()
    events = decisions.withColumn("count", lit(0)).unionByName(
        counts, allowMissingColumns=True
    )
    order_by = ["judged_at", "origin"]
    sums = {"n_uploaded": col("count")}
    with_totals = running_sums(events, ["property_id"], order_by, sums).dropna(
        subset="origin"
    )
    return with_totals.select(
        *decisions.columns[:4], "n_uploaded", *decisions.columns[4:]
    )


def late_forecasts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the forecasts that any of a folder's monitors skipped because they arrived late."""
    late = empty_frame(spark, "property_id bigint, origin timestamp_ntz")
    all_late = bool_and(col("status") == "late").alias("late")
    for path in map(decisions_folder, monitor_folders(output_dir)):
        if folders.exists(spark, path):
            by_forecast = (
                spark.read.schema(DECISIONS_SCHEMA).parquet(path).groupBy(*late.columns)
            )
            late = late.union(by_forecast.agg(all_late).where("late").drop("late"))
    return late.distinct()


def stream_retrain(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    follow: bool = False,
    rule: RetrainRule = DEFAULT_RULE,
    complete: bool = False,
    lateness_hours: float = 0.0,
) -> DataFrame:
    """Run the streaming monitor, retraining and publishing a property's model whenever it fires."""
    workspace = Workspace(
        spark, data_dir, resolve_output_folder(spark, output_dir, "stream-retrain")
    )
    monitor = Monitor(workspace, workspace.folder, rule, follow, lateness_hours)
    monitor.run(
        _stream_readings_and_log(workspace), complete or not output_dir, retrain=True
    )
    result_columns = [
        "n_train",
        "test_origin",
        "yhat",
        "n_test",
        "mae",
        "mape",
        "model_version",
    ]
    runs = with_test_results(
        workspace.models.runs.read().where(col("judged_at").isNotNull())
    )
    return runs.select("property_id", "until_time", "judged_at", *result_columns)
