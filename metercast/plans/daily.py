"""Daily pipeline job: ingest uploads, serve forecasts, monitor accuracy and retrain."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from metercast.operators import serving
from metercast.plans.monitoring import RUN_RESULTS, evaluate_and_republish
from metercast.session import resolve_output_folder
from metercast.settings import DEFAULT_RULE, RetrainRule
from metercast.sources.inputs import read_input
from metercast.stores.models import DEFAULT_EXPERIMENT
from metercast.stores.workspace import Workspace


def run_daily_cycle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rule: RetrainRule = DEFAULT_RULE,
    experiment_name: str = DEFAULT_EXPERIMENT,
) -> DataFrame:
    """Ingest new uploads, serve new requests, monitor the log, and retrain where ``rule`` triggers.

    Every stage reads the input readings followed by the uploaded ones, and monitoring includes the
    forecasts just served. New models serve requests from the next run on. Each stage is idempotent:
    it skips work already in the output directory, so a rerun or restart never loads, serves or
    publishes anything twice.

    Returns this run's decision for each property in the log, with its new model if retrained.
    ``n_appended`` and ``n_served`` count its accepted lines and served requests across all runs.
    """
    workspace = Workspace(
        spark, data_dir, resolve_output_folder(spark, output_dir, "daily")
    )
    workspace.uploads.load(read_input(spark, data_dir, "csv_uploads"))
    readings = workspace.readings()
    token = workspace.monitor.next_token()
    serve_requests = partial(serving.answer, tables=workspace.serving_tables(readings))
    workspace.forecasts.serve(
        read_input(spark, data_dir, "forecast_requests"), serve_requests
    )
    retrained = evaluate_and_republish(
        workspace, readings, rule, experiment_name, token
    )

    def count_ok_rows(df: DataFrame, alias: str) -> DataFrame:
        return (
            df.where("status = 'ok'")
            .groupBy("property_id")
            .agg(count("*").alias(alias))
        )

    retrain_runs = retrained.select(
        "property_id", lit("retrain").alias("status"), *RUN_RESULTS
    )
    trigger_aliases = {"mae": "trigger_mae", "mape": "trigger_mape"}
    count_cols = ["n_appended", "n_served"]
    return (
        workspace.monitor.decisions.read_write(token)
        .withColumnsRenamed(trigger_aliases)
        .join(
            count_ok_rows(workspace.uploads.readings.read(), "n_appended"),
            "property_id",
            "left",
        )
        .join(
            count_ok_rows(workspace.forecasts.answers.read(), "n_served"),
            "property_id",
            "left",
        )
        .join(retrain_runs, ["property_id", "status"], "left")
        .select(
            "property_id",
            *count_cols,
            "status",
            *trigger_aliases.values(),
            "next_cursor",
            *RUN_RESULTS
        )
        .fillna(0, count_cols)
    )
