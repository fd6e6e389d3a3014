"""Storage for forecast service responses."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from metercast.operators import serving
from metercast.operators.ordering import number_all
from metercast.session import run_concurrently
from metercast.settings import HORIZON
from metercast.sources.schemas import SCHEMAS
from metercast.sources.tables import Table
from metercast.stores.sequences import get_high_water_mark, filter_new_rows

_REQUEST_SCHEMA = "request_id bigint, property_id bigint, origin timestamp_ntz"
ANSWERS_SCHEMA = f"{_REQUEST_SCHEMA}, status string, yhat array<double>, model_version int, arrival_no bigint"
LOG_SCHEMA = (
    f"{SCHEMAS['prediction_log']}, request_id bigint, step int, model_version int"
)

_TERMS_SCHEMA = f"terms array<struct<step int, {', '.join(f'{name} double' for name in serving.TERMS)}>>"


class ForecastStore:
    """Stores one ``answers`` row per request and the derived ``log``, ``rejected`` and ``replies``.

    The log includes the columns of the ``prediction_log`` input table, so the monitor can read it.
    If ``explained`` is set, answers also store the forecast's additive components in ``terms``.
    """

    def __init__(self, spark: SparkSession, folder: str, explained: bool = False):
        self.spark = spark
        answers_schema = (
            f"{ANSWERS_SCHEMA}, {_TERMS_SCHEMA}" if explained else ANSWERS_SCHEMA
        )
        self.answers = Table(spark, f"{folder}/answers", answers_schema)
        self.log = Table(spark, f"{folder}/prediction_log", LOG_SCHEMA)
        self.rejected = Table(
            spark, f"{folder}/rejected_requests", f"{_REQUEST_SCHEMA}, status string"
        )
        self.replies = Table(
            spark, f"{folder}/replies", "request_id bigint, reply string"
        )

    def serve(
        self,
        requests: DataFrame,
        predict: Callable[[DataFrame], DataFrame],
        token: str | None = None,
    ) -> None:
        """Run ``predict`` on the distinct queries in new requests and log answers in arrival order.

        First propagates any answers that an interrupted run left out of the derived tables.
        """
        self._pass_on()
        if not self.answers.has(token):
            parsed = serving.parse(
                filter_new_rows(requests, self.answers, "request_id")
            )
            numbered = number_all(
                parsed, ["received_at", "request_id"], "place"
            ).withColumn(
                "arrival_no",
                col("place") + get_high_water_mark(self.answers, "arrival_no"),
            )
            answers = predict(serving.distinct_queries(numbered))
            self.answers.append(serving.join_to_requests(numbered, answers), token)
            self._pass_on()

    def _pass_on(self) -> None:
        token = next(self.answers.recent_tokens(), None)
        if not token or all(
            table.has(token) for table in (self.log, self.rejected, self.replies)
        ):
            return
        answers = self.answers.read_write(token)
        is_served = col("status") == "ok"
        seq = (col("arrival_no") - 1) * HORIZON + col("step")
        predictions = serving.explode_steps(answers.where(is_served)).withColumn(
            "seq", seq
        )
        run_concurrently(
            self.spark,
            lambda: self.log.append(predictions, token),
            lambda: self.rejected.append(answers.where(~is_served), token),
            lambda: self.replies.append(
                serving.with_reply(answers.where(is_served)), token
            ),
        )
