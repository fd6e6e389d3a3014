"""Switch to a retrained model within a batch that spans several of a property's forecasts.

Spark serves a batch with the models published before it. If the monitor then fires, the later
forecasts should have come from the retrained model, whose errors in turn drive the next retraining.
This dependency is sequential, so it runs per property, and only where the monitor fired.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, isnan, lit, nanvl

from metercast.functions.clock import HOUR, SECOND, from_micros
from metercast.operators.arrow_output import arrow_schema, rows_to_tables
from metercast.operators.bundles import Bundle, group_into_bundles
from metercast.operators.joins import broadcast_if_small
from metercast.operators.ridge import STEPS, Weights, build_calendar_features
from metercast.operators.training import CANDIDATE_COLUMNS, Retrainer
from metercast.operators.versions import reading_versions
from metercast.session import materialize
from metercast.settings import RetrainRule
from metercast.streaming.watch import STATE_SCHEMA, Watch, logged, unpack

# A model goes live this long after the decision, which can only be made once its time has passed.
PUBLISHING_DELAY = SECOND

PROGRESS_COLUMNS = (
    f"state struct<{STATE_SCHEMA}>, due bigint, waiting array<timestamp_ntz>"
)
_STEPS_SCHEMA = (
    "property_id bigint, kind string, origin timestamp_ntz, model_version int, yhat array<double>, "
    "until_time timestamp_ntz, judged_at timestamp_ntz, n_pairs bigint, mae double, mape double, "
    f"fired boolean, n_retrains bigint, published_at timestamp_ntz, {PROGRESS_COLUMNS}, "
    f"{CANDIDATE_COLUMNS}"
)


def _group_by_property(events: pa.Table) -> dict[int, dict[str, list]]:
    """Group event values by property and type, with ``answers`` sorted by origin."""
    grouped = {
        property_id: defaultdict(list)
        for property_id in events["property_id"].unique().to_pylist()
    }
    for name in ("state", "cursor", "highest_version", "versions", "recalled"):
        non_null = events.select(["property_id", name]).drop_null()
        for property_id, value in zip(*non_null.to_pydict().values()):
            grouped[property_id][name].append(value)
    forecasts = events.filter(events["origin"].is_valid()).sort_by("origin")
    columns = [
        "property_id",
        "origin",
        "monitored",
        "as_of",
        "published_at",
        "model_version",
        "yhat",
    ]
    inputs = forecasts["lags"].to_numpy(), forecasts["temps"].to_numpy()
    for forecast, lags, temps in zip(forecasts.select(columns).to_pylist(), *inputs):
        grouped[forecast["property_id"]]["answers"].append(
            forecast | {"lags": lags, "temps": temps}
        )
    return grouped


class _PropertyBatchEvaluator:
    """Evaluates one property's batch. Without a ``retrainer``, only checks if the rule fires."""

    def __init__(
        self,
        events: dict[str, list],
        retrainer: Retrainer | None,
        holidays: Sequence[int],
        rule: RetrainRule,
    ):
        self.retrainer = retrainer
        self.holidays = holidays
        self.rule = rule
        state, cursor, self.highest_version = (
            next(iter(events[name]), None)
            for name in ("state", "cursor", "highest_version")
        )
        self.watch = Watch.from_state(tuple(state.values())) if state else Watch(cursor)
        self.answers = events["answers"]
        for forecast in self.answers if retrainer else ():
            forecast["yhat"] = self._floored(np.array(forecast["yhat"]), forecast)
        log = (
            logged(row["origin"], row["yhat"])
            for row in self.answers
            if row["monitored"]
        )
        readings = unpack(events["versions"])
        has_full_history = bool(events["recalled"])
        self.watch.take_in(
            readings, unpack(entry.tobytes() for entry in log), has_full_history
        )
        self.verdicts = []
        self.runs = []
        self.successors = []

    def advance(self, watermark: int) -> None:
        """Process the forecasts in order, each after the decisions that precede its origin."""
        for forecast in self.answers:
            self._judge(min(forecast["origin"] - PUBLISHING_DELAY + 1, watermark))
            if (
                self.successors
                and self.successors[-1]["published_at"] >= forecast["published_at"]
            ):
                self._revise(forecast, self.successors[-1])
        self._judge(watermark)
        self.watch.judge_before(watermark, self.rule)

    def _judge(self, cutoff: int) -> None:
        for decision in self.watch.decisions_before(cutoff, self.rule):
            self.verdicts.append(decision._asdict())
            if decision.fired and self.retrainer:
                run = self.retrainer.train(decision.judged_at) | decision._asdict()
                self.runs.append(
                    run | {"published_at": decision.judged_at + PUBLISHING_DELAY}
                )
                if "trained_until" in run:
                    self.successors.append(self.runs[-1])

    def _revise(self, forecast: dict, model: dict) -> None:
        hours = forecast["origin"] // HOUR + STEPS
        trend_start = model["trained_until"] // HOUR
        calendar = build_calendar_features(
            hours, forecast["temps"], trend_start, self.holidays
        )
        yhat = Weights.from_model(model).forecast(
            calendar, np.array(forecast["lags"]), np.nan
        )
        forecast["yhat"] = self._floored(yhat, forecast)
        forecast["model_version"] = self.highest_version + len(self.successors)
        self.watch.revise(forecast["origin"], forecast["yhat"])

    def _floored(self, yhat: np.ndarray, forecast: dict) -> np.ndarray:
        if np.isnan(yhat).any():
            y, _ = self.retrainer.history.as_of(forecast["as_of"])
            yhat[np.isnan(yhat)] = y.until(forecast["origin"] // HOUR).values.min()
        return yhat

    def steps(self, property_id: int) -> list[dict]:
        """Return all evaluation results except ``runs``, as rows tagged with their ``kind``."""
        state = self.watch.to_state()
        pending = self.watch.waiting.tolist()
        progress = [{"state": state, "due": self.watch.next_due(), "waiting": pending}]
        by_kind = {
            "answer": self.answers,
            "verdict": self.verdicts,
            "progress": progress,
        }
        return [
            row | {"property_id": property_id, "kind": kind}
            for kind in by_kind
            for row in by_kind[kind]
        ]


def evaluate_and_retrain(
    events: DataFrame,
    watermark: int,
    load_readings: Callable[[DataFrame], DataFrame],
    known_versions: DataFrame,
    holidays: Sequence[int],
    rule: RetrainRule,
) -> DataFrame:
    """Run the streaming monitor's rule over a batch, and retrain whenever it fires.

    Args:
        events: For each property, its :func:`pack_events` rows, its forecasts with their
            inputs, and its saved ``state`` or initial ``cursor``. Times are microseconds.
            Predictions that dropped to zero are NaN and are replaced by the minimum actual so far.
        watermark: The time before which all input has arrived.
        load_readings: Returns all readings of the given properties. Called for those where the
            rule fires or a prediction is NaN.

    Returns:
        Rows whose ``kind`` is ``answer``, ``verdict``, ``run`` or ``progress``.
    """
    schema = arrow_schema(_STEPS_SCHEMA)

    def evaluate_bundle(bundle: pa.Table, versions: pa.Table | None) -> pa.Table:
        histories = None if versions is None else Bundle(versions)
        rows = []
        runs = []
        for property_id, property_events in _group_by_property(bundle).items():
            retrainer = (
                Retrainer(histories.of(property_id), holidays) if histories else None
            )
            evaluator = _PropertyBatchEvaluator(
                property_events, retrainer, holidays, rule
            )
            evaluator.advance(watermark)
            rows += evaluator.steps(property_id)
            runs += [
                run | {"property_id": property_id, "kind": "run"}
                for run in evaluator.runs
            ]
        tables = [pa.Table.from_pylist(rows, schema), *rows_to_tables(schema, runs)]
        return pa.concat_tables(tables).combine_chunks()

    events = materialize(events.withColumn("highest_version", lit(None).cast("int")))
    bundles = group_into_bundles(
        events, events.select("property_id").distinct().count()
    )
    steps = materialize(
        bundles.applyInArrow(
            lambda bundle: evaluate_bundle(bundle, None), _STEPS_SCHEMA
        )
    )
    ids_with_nan = events.where(exists("yhat", isnan)).select("property_id")
    rerun_ids = broadcast_if_small(
        steps.where("fired").select("property_id").union(ids_with_nan).distinct()
    )
    if n_reruns := rerun_ids.count():

        def filter_to_reruns(df: DataFrame) -> DataFrame:
            return df.join(rerun_ids, "property_id", "left_semi")

        decision_times = steps.select("property_id", "judged_at")
        as_of_times = decision_times.union(
            events.select("property_id", from_micros(col("as_of")))
        ).dropna()
        versions = reading_versions(
            load_readings(rerun_ids), filter_to_reruns(as_of_times), "judged_at"
        )
        max_versions = (
            filter_to_reruns(known_versions)
            .groupBy("property_id")
            .agg(F.max("model_version"))
        )
        rerun_events = filter_to_reruns(events).unionByName(
            max_versions.toDF("property_id", "highest_version"), True
        )
        cogrouped = group_into_bundles(rerun_events, n_reruns).cogroup(
            group_into_bundles(versions, n_reruns)
        )
        unchanged = steps.join(rerun_ids, "property_id", "left_anti")
        steps = unchanged.union(cogrouped.applyInArrow(evaluate_bundle, _STEPS_SCHEMA))
    return steps.withColumns({name: nanvl(name, lit(None)) for name in ("mae", "mape")})
