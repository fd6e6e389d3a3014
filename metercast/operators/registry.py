"""Model registry: assign versions and look up live deployments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, lit, when

from metercast.functions.payloads import run_descriptor
from metercast.operators.joins import broadcast_if_small
from metercast.operators.ordering import running_sums, last_n_per_key


def register_runs(runs: DataFrame, registered: DataFrame) -> DataFrame:
    """Assign a version and descriptor to each unregistered successful run, in completion order.

    Versions are a running sum that starts at the property's highest version and adds one per run.
    """
    new_runs = (
        runs.where(col("run_state") == "SUCCEEDED")
        .select(
            "run_id",
            "property_id",
            "model_uri",
            "finished_at",
            lit(1).alias("increment"),
        )
        .dropna(subset=["property_id", "model_uri"])
        .join(registered, "run_id", "left_anti")
    )
    max_versions = registered.groupBy("property_id").agg(
        F.max("model_version").alias("increment")
    )
    increments = max_versions.unionByName(new_runs, allowMissingColumns=True)
    is_run = col("run_id").isNotNull()
    order = [is_run, asc_nulls_last("finished_at"), "run_id"]
    return (
        running_sums(
            increments, ["property_id"], order, {"model_version": col("increment")}
        )
        .where(is_run)
        .select("run_id", "property_id", col("model_version").cast("int"), "model_uri")
        .withColumn("descriptor", run_descriptor())
    )


def get_latest_deployments(deployments: DataFrame) -> DataFrame:
    """Return each property's latest deployment, previous version and deployment count."""
    order = ["published_at", "model_version", "run_id"]

    def nth_last(n, column):
        return F.max(when(col("from_end") == n, col(column)))

    last_two = last_n_per_key(
        deployments.select("property_id", *order), ["property_id"], order, 2
    )
    counts = deployments.groupBy("property_id").agg(count("*").alias("n_deployments"))
    return (
        last_two.groupBy("property_id")
        .agg(
            nth_last(1, "run_id").alias("run_id"),
            nth_last(2, "model_version").alias("previous_version"),
        )
        .join(counts, "property_id")
    )


def live_models(
    deployments: DataFrame, properties: DataFrame | None = None
) -> DataFrame:
    """Return :func:`get_latest_deployments` with weights, optionally limited to ``properties``."""
    latest = get_latest_deployments(deployments)
    if properties is not None:
        latest = latest.join(properties, "property_id", "left_semi")
    # Broadcast the narrow side to avoid shuffling weights, which take kilobytes per version.
    return deployments.join(broadcast_if_small(latest), ["property_id", "run_id"])
