"""Model registry for forecasters: weights, versions, training runs and live deployments."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    element_at,
    greatest,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from metercast.functions import clock
from metercast.functions.model import Holidays
from metercast.functions.payloads import run_descriptor
from metercast.operators import registry, serving
from metercast.operators.runs import TRAINING_PREFIX, unpivot_metrics
from metercast.session import run_concurrently
from metercast.sources.literals import empty_frame
from metercast.sources.schemas import MODEL_DETAILS, SCHEMAS
from metercast.sources.tables import Table

DEFAULT_EXPERIMENT = "PRODUCTION"

MODELS_SCHEMA = SCHEMAS["forecast_models"]
DETAILED_SCHEMA = f"{MODELS_SCHEMA}, {MODEL_DETAILS}"
LIVE_SCHEMA = f"{DETAILED_SCHEMA}, previous_version int, n_deployments bigint"
VERSIONS_SCHEMA = "run_id bigint, property_id bigint, model_version int, model_uri string, descriptor string"
RUNS_SCHEMA = (
    f"{DETAILED_SCHEMA}, "
    "experiment_name string, until_time timestamp_ntz, judged_at timestamp_ntz, "
    "n_train bigint, penalty double, train_mae double, train_mape double, valid_mae double, "
    "valid_mape double, test_origin timestamp_ntz, test_lags array<double>, "
    "test_temps array<double>, test_yhat array<double>, test_n bigint, test_mae double, "
    "test_mse double, test_mape double"
)

# Maps each tracked metric name to its column in the runs table.
TRACKED_METRICS = {
    "MAE": "test_mae",
    "MSE": "test_mse",
    "MAPE": "test_mape",
    f"{TRAINING_PREFIX}MAE": "train_mae",
    f"{TRAINING_PREFIX}MAPE": "train_mape",
    f"{TRAINING_PREFIX}MAE_val": "valid_mae",
    f"{TRAINING_PREFIX}MAPE_val": "valid_mape",
}

_RUN_KEYS = ["run_id", "property_id"]


class ModelStore:
    """Stores newly published forecasters, extending the read-only ``inherited`` model history.

    Stored ``models`` have the columns of the ``forecast_models`` input table, plus optional
    changepoints and per-holiday weights. Serving supports a mix of models with and without them.
    """

    def __init__(
        self, spark: SparkSession, folder: str, inherited: DataFrame | None = None
    ):
        self.spark = spark
        self.inherited = (
            empty_frame(spark, MODELS_SCHEMA) if inherited is None else inherited
        )
        self.runs = Table(spark, f"{folder}/forecaster_runs", RUNS_SCHEMA)
        self.metrics = Table(spark, f"{folder}/forecaster_metrics")
        self.test_forecasts = Table(spark, f"{folder}/test_forecasts")
        self.versions = Table(spark, f"{folder}/model_versions", VERSIONS_SCHEMA)
        self.models = Table(spark, f"{folder}/forecast_models", DETAILED_SCHEMA)
        self.live = Table(spark, f"{folder}/live_models", LIVE_SCHEMA, ["property_id"])

    def next_token(self) -> str:
        """Return the next training token, reusing the last one if its deployment didn't complete."""
        return f"training-{self.live.n_writes() + 1}"

    def all_models(self) -> DataFrame:
        """Return all models deployed so far, including inherited ones."""
        return self.inherited.unionByName(self.models.read(), allowMissingColumns=True)

    def known_versions(self) -> DataFrame:
        """Return all assigned model versions, with ``published_at`` for the deployed ones."""
        all_versions = self.all_models().unionByName(
            self.versions.read(), allowMissingColumns=True
        )
        return all_versions.select("property_id", "model_version", "published_at")

    def publish(
        self, trained: DataFrame, holidays: Holidays, experiment_name: str, token: str
    ) -> DataFrame:
        """Track, register and deploy newly trained forecasters, and return their runs.

        ``trained`` may identify each run's trigger in ``until_time`` and ``judged_at``, and override
        its ``published_at``. Series too short to train on are recorded as runs without a version.
        Models trained without a holdout set have no test forecast.
        """
        self.runs.append(self._versioned(trained, experiment_name), token)
        runs = self.runs.read_write(token)
        fitted = runs.where(col("model_version").isNotNull())
        tested = fitted.where(col("test_origin").isNotNull())
        uri = concat(
            lit(f"{self.models.path}#"), "property_id", lit("/"), "model_version"
        )
        versions = fitted.withColumn("model_uri", uri).withColumn(
            "descriptor", run_descriptor()
        )
        metrics = unpivot_metrics(
            fitted, [*_RUN_KEYS, "experiment_name"], TRACKED_METRICS
        )
        run_concurrently(
            self.spark,
            lambda: self.metrics.append(metrics, token),
            lambda: self.test_forecasts.append(
                _decompose_test_forecasts(tested, holidays), token
            ),
            lambda: self.versions.append(versions, token),
            lambda: self.models.append(fitted, token),
        )
        self.make_live(fitted, token)
        return runs

    def make_live(self, deployed: DataFrame, token: str | None = None) -> None:
        """Upsert live models for the properties in ``deployed``, or for all on the first write."""
        changed = deployed if self.live.n_writes() else None
        self.live.append(registry.live_models(self.all_models(), changed), token)

    def _versioned(self, trained: DataFrame, experiment_name: str) -> DataFrame:
        latest_versions = (
            self.known_versions()
            .groupBy("property_id")
            .agg(
                F.max("model_version").alias("highest"),
                F.max("published_at").alias("not_before"),
            )
        )
        missing_columns = {
            field.name: lit(None).cast(field.dataType)
            for field in StructType.fromDDL(f"{RUNS_SCHEMA}, last_actual timestamp_ntz")
            if field.name not in trained.columns
        }
        is_fitted = col("trained_until").isNotNull()
        version_offset = count_if(is_fitted).over(
            Window.partitionBy("property_id").orderBy("until_time")
        )
        version = (coalesce("highest", lit(0)) + version_offset).cast("int")
        run_id = shiftrightunsigned(xxhash64("property_id", "model_version"), 1)
        # Derive the timestamp from the data to keep reruns deterministic. Ties resolve to the higher
        # version, so the new model always supersedes earlier ones.
        published_at = coalesce(
            "published_at",
            greatest("last_actual", "trained_until", "judged_at", "not_before"),
        )
        return (
            trained.withColumns(
                missing_columns | {"experiment_name": lit(experiment_name)}
            )
            .join(latest_versions, "property_id", "left")
            .withColumn("model_version", when(is_fitted, version))
            .withColumn("run_id", when(is_fitted, run_id))
            .withColumn("published_at", when(is_fitted, published_at))
        )


def _decompose_test_forecasts(runs: DataFrame, holidays: Holidays) -> DataFrame:
    """Decompose each run's test forecast into per-step components using its saved weights."""
    inputs = runs.withColumns(
        {
            "origin": col("test_origin"),
            "age_hours": clock.hours_between("trained_until", "test_origin"),
            "lags": col("test_lags"),
            "temps": col("test_temps"),
        }
    )
    return (
        serving.components(inputs, [*_RUN_KEYS, "test_yhat"], holidays)
        .withColumn("yhat", element_at("test_yhat", col("step")))
        .drop("test_yhat")
    )


def with_test_results(runs: DataFrame) -> DataFrame:
    """Add the test forecast and its error metrics under the column aliases used in reports."""
    aliases = {
        name: col(f"test_{name}") for name in ("origin", "yhat", "mae", "mse", "mape")
    }
    return runs.withColumns(aliases | {"n_test": col("test_n")})
