"""State persisted between passes of the polling monitor."""

from collections.abc import Callable
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    lit,
    posexplode,
    when,
)

from metercast.operators import monitor
from metercast.operators.dashboards import (
    MODEL_MAE,
    MODEL_MAPE,
    RETRAINS,
    verdicts_to_metric_samples,
)
from metercast.operators.ordering import last_n_per_key
from metercast.session import run_concurrently
from metercast.settings import RetrainRule
from metercast.sources.schemas import SCHEMAS
from metercast.sources.tables import Table
from metercast.stores.gauges import GaugeStore

DECISIONS_SCHEMA = (
    "property_id bigint, cursor_time timestamp_ntz, until_time timestamp_ntz, n_actuals bigint, "
    "n_preds bigint, status string, mae double, mape double, next_cursor timestamp_ntz"
)
REQUESTS_SCHEMA = (
    "property_id bigint, until_time timestamp_ntz, mae double, mape double"
)
GAUGES_SCHEMA = (
    "property_id bigint, model_mae double, model_mape double, retrain_total bigint"
)


class MonitorStore:
    """Stores ``decisions`` and the derived retraining ``requests``, ``gauges`` and ``cursors``.

    The cursor log extends the read-only ``inherited`` entries. ``published`` holds the gauge time
    series, including those from the streaming monitor and the loop.
    """

    def __init__(self, spark: SparkSession, folder: str, inherited: DataFrame):
        self.inherited = inherited
        self.decisions = Table(spark, f"{folder}/monitor_decisions", DECISIONS_SCHEMA)
        self.requests = Table(spark, f"{folder}/retrain_requests", REQUESTS_SCHEMA)
        self.gauges = Table(
            spark, f"{folder}/monitor_gauges", GAUGES_SCHEMA, ["property_id"]
        )
        self.cursors = Table(
            spark, f"{folder}/monitor_cursors", SCHEMAS["monitor_cursors"]
        )
        self.published = GaugeStore(spark, folder)

    def next_token(self) -> str:
        """Return the token for the next pass, reusing the last one if that pass wasn't committed."""
        return f"pass-{self.cursors.n_writes() + 1}"

    def cursor_lines(self) -> DataFrame:
        """Return the full cursor log, including inherited entries."""
        return self.inherited.unionByName(self.cursors.read())

    def judge(
        self, readings: DataFrame, log: DataFrame, rule: RetrainRule, token: str
    ) -> None:
        """Record a pass's decisions and retraining requests without advancing the cursors."""
        if not self.decisions.has(token):
            cursors = monitor.current_cursors(self.cursor_lines())
            self.decisions.append(
                monitor.decide_by_position(readings, log, cursors, rule), token
            )
        retrain_requests = self.decisions.read_write(token).where(
            col("status") == "retrain"
        )
        self.requests.append(retrain_requests, token)

    def pending_requests(self, is_trained: Callable[[str], bool]) -> DataFrame:
        """Return each property's latest request since the last pass that satisfies ``is_trained``."""
        tokens = takewhile(
            lambda token: not is_trained(token), self.requests.recent_tokens()
        )
        pending = self.requests.read_write(*tokens)
        return last_n_per_key(pending, ["property_id"], ["until_time"], 1).drop(
            "from_end"
        )

    def commit(self, token: str) -> None:
        """Commit a pass: publish its gauges, then append the initial and advanced cursors."""
        decisions = self.decisions.read_write(token)
        retrain_counts = self.requests.read().groupBy("property_id").count()
        gauges = (
            decisions.where(col("mae").isNotNull())
            .join(retrain_counts, "property_id", "left")
            .withColumn("n_retrains", coalesce("count", lit(0)))
        )
        metric_names = {"mae": MODEL_MAE, "mape": MODEL_MAPE, "n_retrains": RETRAINS}
        run_concurrently(
            gauges.sparkSession,
            lambda: self.gauges.append(gauges.withColumnsRenamed(metric_names), token),
            lambda: self.published.samples.append(
                verdicts_to_metric_samples(gauges, "until_time"), token
            ),
        )

        last_seqs = (
            self.cursor_lines()
            .groupBy("property_id")
            .agg(F.max("seq").alias("last_seq"))
        )
        initial_cursor = when(col("last_seq").isNull(), col("cursor_time"))
        next_cursor = when(col("status") == "retrain", col("next_cursor"))
        cursor_entries = (
            decisions.join(last_seqs, "property_id", "left")
            .select(
                "property_id",
                "last_seq",
                posexplode(array_compact(array(initial_cursor, next_cursor))).alias(
                    "index", "cursor_time"
                ),
            )
            .withColumn("seq", coalesce("last_seq", lit(0)) + col("index") + 1)
        )
        self.cursors.append(cursor_entries, token)
