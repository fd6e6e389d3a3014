"""Serving, monitoring and retraining as a feedback loop in a single stream.

Each step runs as of the arrival time of its readings, so processing a backlog produces the same
forecasts and models as processing the input live. The current time is the latest arrival time.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, struct, when

from metercast.functions import clock, payloads
from metercast.operators import serving
from metercast.operators.joins import skew_aware_join
from metercast.operators.monitor import current_cursors
from metercast.operators.narrow_serving import ScanPruner
from metercast.operators.outlooks import with_outlook
from metercast.operators.serving import QUERY_KEY
from metercast.operators.training import with_holdout_errors
from metercast.operators.versions import with_first_available_history
from metercast.session import run_concurrently, materialize, resolve_output_folder
from metercast.settings import DEFAULT_RULE, HORIZON, RetrainRule
from metercast.sources.inputs import stream_input
from metercast.sources.schemas import SCHEMAS
from metercast.sources.tables import Table
from metercast.stores.models import DEFAULT_EXPERIMENT
from metercast.stores.workspace import Workspace
from metercast.streaming import watch
from metercast.streaming.arrivals import Arrivals, TimeSlice
from metercast.streaming.batches import start_foreach_batch
from metercast.streaming.events import pack_events
from metercast.streaming.feedback import PROGRESS_COLUMNS, evaluate_and_retrain

VERDICTS_SCHEMA = (
    "property_id bigint, origin timestamp_ntz, until_time timestamp_ntz, judged_at timestamp_ntz, "
    "n_pairs bigint, mae double, mape double, fired boolean"
)


class RetrainingLoop:
    """Serves requests, evaluates forecasts against new actuals and retrains when the rule fires.

    All results of a micro-batch go into a single write to ``steps``. The new models, ``verdicts``,
    per-property ``progress``, responses and, last, the ``pending`` requests are derived from it.
    """

    def __init__(
        self,
        workspace: Workspace,
        rule: RetrainRule = DEFAULT_RULE,
        lateness_hours: float = 0,
    ):
        self.workspace, self.rule = workspace, rule
        spark, folder = workspace.spark, workspace.folder
        self.arrivals = Arrivals(workspace, f"{folder}/loop_input", lateness_hours)
        self.steps = Table(spark, f"{folder}/loop_steps")
        self.verdicts = Table(spark, f"{folder}/loop_verdicts", VERDICTS_SCHEMA)
        progress_schema = f"property_id bigint, {PROGRESS_COLUMNS}"
        self.progress = Table(
            spark, f"{folder}/loop_progress", progress_schema, ["property_id"]
        )
        self.pending = Table(
            spark, f"{folder}/loop_pending", SCHEMAS["forecast_requests"]
        )

    def advance(self, batch: DataFrame, token: str) -> None:
        """Process a micro-batch of requests and readings, plus any newly uploaded lines."""
        pending = self.pending.read()
        requests = pending.union(
            batch.where("request_id IS NOT NULL").select(*pending.columns)
        )
        origin = clock.floor_time(payloads.from_date("payload"), clock.HOUR)
        requests = materialize(requests.withColumn("origin", origin))
        if not self.steps.has(token):
            self.steps.append(
                self._decide(requests, self.arrivals.release(batch, token)), token
            )
        steps = self.steps.read_write(token)
        kind = col("kind")
        decisions = steps.where(kind == "verdict")
        runs = steps.where(kind == "run")
        waiting = steps.where(kind == "waiting")
        responses = steps.where(kind == "answer").fillna("ok", "status")
        workspace = self.workspace

        def publish_models() -> None:
            if not runs.isEmpty():
                workspace.models.publish(
                    runs, workspace.holidays, DEFAULT_EXPERIMENT, token
                )

        ready_requests = requests.join(waiting, QUERY_KEY, "left_anti")
        run_concurrently(
            workspace.spark,
            publish_models,
            lambda: self.verdicts.append(decisions, token),
            lambda: workspace.monitor.published.publish(decisions, token),
            lambda: self.progress.append(steps.where(kind == "progress"), token),
            lambda: workspace.forecasts.serve(
                ready_requests, lambda queries: responses, token
            ),
        )
        self.pending.replace(requests.join(waiting, QUERY_KEY, "left_semi"), token)

    def _decide(self, requests: DataFrame, time_slice: TimeSlice) -> DataFrame:
        workspace = self.workspace
        history = self.arrivals.history()
        now = time_slice.now
        # A forecast first requested after its horizon has ended is served but not monitored.
        is_on_time = bool_or(col("received_at") <= clock.add_hours("origin", HORIZON))
        queries = (
            requests.groupBy(*QUERY_KEY).agg(is_on_time.alias("monitored")).dropna()
        )
        pruner = ScanPruner(queries)
        outlooks = pruner.outlooks(workspace.outlooks())
        models = pruner.models(workspace.models.all_models())
        enriched = with_first_available_history(
            queries, pruner.readings(history.table.read())
        )
        enriched = with_outlook(serving.with_live_model(enriched, models), outlooks)
        prepared = materialize(serving.finalize_inputs(serving.with_status(enriched)))
        is_due = col("as_of") < now
        is_ok = col("status") == "ok"

        served = prepared.where(is_due & is_ok).withColumn("lowest", lit(float("nan")))
        inputs = served.select(
            *QUERY_KEY, "monitored", "published_at", "lags", "temps", "as_of"
        )
        forecasts = (
            serving.forecast(served, models, workspace.holidays)
            .join(inputs, QUERY_KEY)
            .withColumns(
                {name: clock.to_micros(name) for name in ("origin", "published_at")}
            )
        )
        active_ids = time_slice.readings.select("property_id").union(
            served.select("property_id")
        )
        states = materialize(self._starts(active_ids.distinct(), now))
        new_origins = served.where("monitored").selectExpr(*QUERY_KEY, "true AS is_new")
        monitored = new_origins.union(
            states.selectExpr("property_id", "explode(waiting)", "false")
        )
        events = (
            pack_events(time_slice, history, watch.GRACE_PERIOD, monitored)
            .unionByName(forecasts, allowMissingColumns=True)
            .unionByName(states.drop("waiting"), allowMissingColumns=True)
        )
        versions = workspace.models.known_versions()
        steps = evaluate_and_retrain(
            events, now, history.of, versions, workspace.holidays, self.rule
        )
        kind = when(is_due, "answer").otherwise("waiting").alias("kind")
        unserved = prepared.where(~(is_due & is_ok)).select(*QUERY_KEY, kind, "status")
        return with_holdout_errors(steps).unionByName(
            unserved, allowMissingColumns=True
        )

    def _starts(self, active_ids: DataFrame, now: int) -> DataFrame:
        """Return the saved state and initial cursor of each property that is active or due."""
        active_flags = active_ids.withColumn("active", lit(True))
        states = self.progress.read().join(active_flags, "property_id", "left")
        cursors = current_cursors(self.workspace.monitor.cursor_lines()).join(
            active_ids, "property_id"
        )
        return (
            states.where(col("active") | (col("due") < now))
            .select("property_id", "state", "waiting")
            .unionByName(
                cursors.withColumn("cursor", clock.to_micros("cursor_time")), True
            )
        )

    def history(self) -> DataFrame:
        """Return each response with its forecast's evaluation and any resulting model version."""
        runs = self.workspace.models.runs.read().where(col("until_time").isNotNull())
        retrained = runs.selectExpr(
            "property_id", "model_version", "published_at AS retrained_at"
        )
        next_versions = runs.selectExpr(
            "property_id",
            "until_time",
            "true AS fired",
            "model_version AS next_version",
        )
        outcome = struct("fired", "n_pairs", "mae", "mape", "next_version")
        outcomes = (
            self.verdicts.read()
            .join(next_versions, ["property_id", "until_time", "fired"], "left")
            .groupBy(*QUERY_KEY)
            .agg(F.max(outcome).alias("outcome"))
        )
        responses = self.workspace.forecasts.answers.read()
        responses = responses.join(retrained, ["property_id", "model_version"], "left")
        return skew_aware_join(responses, outcomes, QUERY_KEY, "left").select(
            "request_id",
            *QUERY_KEY,
            "status",
            "model_version",
            "retrained_at",
            "yhat",
            "outcome.*",
        )


def continuous_retraining_loop(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    follow: bool = False,
    rule: RetrainRule = DEFAULT_RULE,
    complete: bool = False,
    lateness_hours: float = 0.0,
) -> DataFrame:
    """Serve, monitor and retrain in one loop, so retrained models are also served and evaluated.

    A request waits up to a day for the readings in its lookback window. Forecasts are evaluated as
    in ``stream_monitor``, which also documents uploads, ``complete`` and ``lateness_hours``. A new
    model is trained on the data available when the monitor fired, and serves the origins after
    that time.

    Returns one row per answered request. ``retrained_at`` is set if a retrained model served it,
    ``fired`` and the error metrics once the forecast has been evaluated, and ``next_version`` if
    that evaluation led to a new model.
    """
    folder = resolve_output_folder(spark, output_dir, "loop")
    loop = RetrainingLoop(Workspace(spark, data_dir, folder), rule, lateness_hours)
    if (complete or not output_dir) and not follow:
        loop.arrivals.announce_complete()
    inputs = (
        stream_input(spark, data_dir, name)
        for name in ("forecast_requests", "meter_readings")
    )
    arrivals = loop.arrivals.stream(*inputs)
    start_foreach_batch(
        arrivals, loop.advance, folder, "loop", follow
    ).awaitTermination()
    return loop.history()
