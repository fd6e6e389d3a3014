"""Storage for the monitoring metrics used by dashboards and alerts."""

from pyspark.sql import DataFrame, SparkSession

from metercast.operators.dashboards import gauge_levels, verdicts_to_metric_samples
from metercast.operators.ordering import last_n_per_key
from metercast.sources.schemas import SCHEMAS
from metercast.sources.tables import Table

LEVELS_SCHEMA = (
    "property_id bigint, origin timestamp_ntz, judged_at timestamp_ntz, mae double, mape double, "
    "n_retrains bigint"
)


class GaugeStore:
    """Stores gauge ``samples`` in the ``metric_samples`` schema and latest values in ``levels``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.samples = Table(
            spark, f"{folder}/metric_samples", SCHEMAS["metric_samples"]
        )
        self.levels = Table(
            spark, f"{folder}/gauge_levels", LEVELS_SCHEMA, ["property_id"]
        )

    def publish(self, decisions: DataFrame, token: str) -> None:
        """Emit gauge samples for each property at every ``judged_at`` in the new decisions.

        ``levels`` is written last, so an interrupted batch is retried from the same gauge values.
        """
        levels = gauge_levels(decisions, self.levels.read())
        self.samples.append(verdicts_to_metric_samples(levels, "judged_at"), token)
        self.levels.append(
            last_n_per_key(levels, ["property_id"], ["origin"], 1), token
        )
