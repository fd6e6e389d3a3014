"""Tracking, registration and deployment of regression models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, lit

from metercast.operators.ordering import last_n_per_key
from metercast.operators.regression import TERMS_SCHEMA, LinearModel
from metercast.operators.runs import unpivot_metrics
from metercast.operators.table_fits import FIT_COLUMNS
from metercast.sources.literals import literal_frame
from metercast.sources.tables import Table

TRACKED_COLUMNS = ("alpha", "l1_ratio", "rmse", "mae", "r2")
VERSIONS_SCHEMA = "model_version int, run_name string, model_uri string"
UPLOAD_MODELS_SCHEMA = f"{FIT_COLUMNS}, target string, target_at int, feature_names array<string>, run_name string"
UPLOAD_VERSIONS_SCHEMA = (
    f"upload_id bigint, {VERSIONS_SCHEMA}, feature_names array<string>"
)


class RegressionStore:
    """Stores ``models`` and scalers, their ``versions`` and ``metrics``, and the ``live`` model."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.models = Table(spark, f"{folder}/regression_models", TERMS_SCHEMA)
        self.versions = Table(spark, f"{folder}/regression_versions", VERSIONS_SCHEMA)
        self.metrics = Table(spark, f"{folder}/regression_metrics")
        self.live = Table(spark, f"{folder}/live_regression", TERMS_SCHEMA)

    def save(self, model: LinearModel) -> str:
        """Save a model and return its run name."""
        run_name = f"fit-{self.models.n_writes() + 1}"
        self.models.append(model.to_frame(self.spark), run_name)
        return run_name

    def load(self, run_name: str) -> LinearModel:
        """Load the model saved by a run."""
        return LinearModel.from_frame(self.models.read_write(run_name))

    def register(self, run_name: str) -> None:
        """Register a saved model as the next version."""
        row = (self.versions.n_writes() + 1, run_name, f"{self.models.path}#{run_name}")
        self.versions.append(
            literal_frame(self.spark, [row], VERSIONS_SCHEMA), run_name
        )

    def track(self, fits: DataFrame) -> None:
        """Log the hyperparameters and metrics of each ``run_name`` as name/value rows."""
        self.metrics.append(
            unpivot_metrics(
                fits, ["run_name"], {name: name for name in TRACKED_COLUMNS}
            )
        )

    def deploy(self, run_name: str) -> None:
        """Deploy a saved model, replacing the live one."""
        self.live.replace(self.models.read_write(run_name))

    def score(self, unscaled: DataFrame) -> DataFrame:
        """Add a ``prediction`` column using the live model's stored scaler and weights."""
        return unscaled.withColumn(
            "prediction", LinearModel.from_frame(self.live.read()).predict()
        )


class UploadRegressionStore:
    """Stores ``models`` fitted on uploaded tables, their ``metrics`` and per-upload ``versions``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.models = Table(spark, f"{folder}/upload_models", UPLOAD_MODELS_SCHEMA)
        self.versions = Table(
            spark, f"{folder}/upload_model_versions", UPLOAD_VERSIONS_SCHEMA
        )
        self.metrics = Table(spark, f"{folder}/upload_model_metrics")

    def save(self, models: DataFrame) -> str:
        """Save one model per upload and return their shared run name."""
        run_name = f"fit-{self.models.n_writes() + 1}"
        self.models.append(models.withColumn("run_name", lit(run_name)), run_name)
        return run_name

    def track(self, fits: DataFrame, run_name: str) -> None:
        """Log the hyperparameters and metrics of each upload's fit as name/value rows."""
        runs = fits.withColumn("run_name", lit(run_name))
        metric_columns = dict(zip(TRACKED_COLUMNS, TRACKED_COLUMNS))
        self.metrics.append(
            unpivot_metrics(runs, ["upload_id", "run_name"], metric_columns), run_name
        )

    def register(self, run_name: str) -> None:
        """Register each model in a run as the next version for its upload."""
        max_versions = (
            self.versions.read()
            .groupBy("upload_id")
            .agg(F.max("model_version").alias("taken"))
        )
        version_columns = {
            "model_version": coalesce("taken", lit(0)) + 1,
            "model_uri": concat(lit(f"{self.models.path}#{run_name}/"), "upload_id"),
        }
        saved_models = self.models.read_write(run_name).join(
            max_versions, "upload_id", "left"
        )
        self.versions.append(saved_models.withColumns(version_columns), run_name)

    def latest(self) -> DataFrame:
        """Return the model with the highest version for each upload."""
        latest_versions = last_n_per_key(
            self.versions.read(), ["upload_id"], ["model_version"], 1
        )
        return self.models.read().join(
            latest_versions, ["upload_id", "run_name"], "left_semi"
        )
