"""Model registration, deployment and reporting for tracked training runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from metercast.operators import registry, runs
from metercast.session import resolve_output_folder
from metercast.sources.inputs import read_input, read_or_empty
from metercast.sources.tables import Table
from metercast.stores.models import MODELS_SCHEMA, ModelStore


def _read_training_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "training_runs")


def register_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each successful, unregistered run its property's next model version and a descriptor.

    Existing versions in ``forecast_models`` are also copied to ``model_versions``. The result
    contains only versions registered from tracked runs. The job is idempotent: a rerun returns
    the same rows without registering duplicates.
    """
    versions = ModelStore(
        spark, resolve_output_folder(spark, output_dir, "register")
    ).versions
    null_string = lit(None).cast("string")
    existing_models = read_or_empty(spark, data_dir, "forecast_models")
    models_to_copy = existing_models.join(versions.read(), "run_id", "left_anti")
    versions.append(
        models_to_copy.withColumns(
            {"model_uri": null_string, "descriptor": null_string}
        )
    )
    versions.append(
        registry.register_runs(_read_training_runs(spark, data_dir), versions.read())
    )
    registered = versions.read().where(col("descriptor").isNotNull())
    return registered.join(_read_training_runs(spark, data_dir), "run_id", "left_semi")


def deploy_live_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deploy the published models, updating ``live_models`` with each property's latest model.

    Runs already in ``deployments`` are not appended again, so the input may mix new and
    previously deployed models.
    """
    folder = resolve_output_folder(spark, output_dir, "deploy")
    published = read_input(spark, data_dir, "forecast_models")
    deployments = Table(spark, f"{folder}/deployments", MODELS_SCHEMA)
    deployments.append(published.join(deployments.read(), "run_id", "left_anti"))
    store = ModelStore(spark, folder, deployments.read())
    store.make_live(published)
    output_cols = [
        "run_id",
        "model_version",
        "published_at",
        "previous_version",
        "n_deployments",
    ]
    return store.live.read().select("property_id", *output_cols)


def latest_active_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest active run per experiment and property, so callers can wait for it."""
    return runs.get_latest_active_runs(_read_training_runs(spark, data_dir))


def final_epoch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's final-epoch metrics as name/value rows."""
    return runs.final_epoch(_read_training_runs(spark, data_dir))


def metric_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every tabular run against the deployment thresholds and list the failing metrics.

    The gate treats the ``r2`` threshold as an upper bound, like the error metrics;
    ``passed_r2_min`` gives the result when it is treated as a lower bound.
    """
    return (
        _read_training_runs(spark, data_dir)
        .where(col("property_id").isNull())
        .select(
            "run_id",
            *(runs.last_metric(name).alias(name) for name in runs.GATE_THRESHOLDS),
        )
        .withColumns(
            {
                "failed": runs.failed_metrics(),
                "passed": runs.passes_gate(),
                "passed_r2_min": runs.passes_gate(minima=["r2"]),
            }
        )
    )


def best_runs_per_experiment(
    spark: SparkSession, data_dir: str, places: int = 3
) -> DataFrame:
    """List each experiment's best regression runs with their parameters."""
    return runs.best_regression_runs(_read_training_runs(spark, data_dir), places)
