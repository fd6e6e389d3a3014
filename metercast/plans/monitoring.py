"""Batch jobs for the retraining monitor, and reports for validating and tuning its rule."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from metercast.operators import monitor
from metercast.operators.training import train_requested
from metercast.session import resolve_output_folder
from metercast.settings import DEFAULT_RULE, RetrainRule
from metercast.sources.inputs import read_input, read_or_empty
from metercast.stores.models import DEFAULT_EXPERIMENT, with_test_results
from metercast.stores.workspace import Workspace

RUN_RESULTS = ("n_train", "origin", "yhat", "n_test", "mae", "mape", "model_version")


def _load_readings_and_log(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the meter readings and the prediction log.

    The log doesn't exist until the first forecast is served, so a missing log is read as empty.
    """
    return (
        read_input(spark, data_dir, "meter_readings"),
        read_or_empty(spark, data_dir, "prediction_log"),
    )


def monitor_pass(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rule: RetrainRule = DEFAULT_RULE,
) -> DataFrame:
    """Evaluate the retraining rule for each property, and update its cursor.

    The last 24 readings and predictions are paired by position. Appends to ``retrain_requests``,
    ``monitor_gauges``, ``metric_samples`` and ``monitor_cursors``. The next pass resumes from those
    cursors, so the same hours never trigger retraining twice.
    """
    workspace = Workspace(
        spark, data_dir, resolve_output_folder(spark, output_dir, "monitor")
    )
    store = workspace.monitor
    token = workspace.monitor.next_token()
    store.judge(workspace.readings(), workspace.prediction_log(), rule, token)
    store.commit(token)
    return store.decisions.read_write(token)


def monitor_and_retrain(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rule: RetrainRule = DEFAULT_RULE,
    experiment_name: str = DEFAULT_EXPERIMENT,
) -> DataFrame:
    """Run a monitor pass, then retrain and republish models for the flagged properties.

    Pending requests from earlier :func:`monitor_pass` runs are also processed, once each. Cursors
    advance only after the new models are published, so an interrupted run is resumed by the next
    one without publishing a duplicate model version.
    """
    workspace = Workspace(
        spark, data_dir, resolve_output_folder(spark, output_dir, "retrain")
    )
    token = workspace.monitor.next_token()
    return evaluate_and_republish(
        workspace, workspace.readings(), rule, experiment_name, token
    )


def evaluate_and_republish(
    workspace: Workspace,
    readings: DataFrame,
    rule: RetrainRule,
    experiment_name: str,
    token: str,
) -> DataFrame:
    """Run or resume the pass for ``token``, and return its requests with their training results."""
    workspace.monitor.judge(readings, workspace.prediction_log(), rule, token)
    is_trained = workspace.models.runs.has
    requests = workspace.monitor.pending_requests(
        lambda pass_token: pass_token != token and is_trained(pass_token)
    )
    trained = train_requested(readings, requests, workspace.holidays)
    runs = workspace.models.publish(trained, workspace.holidays, experiment_name, token)
    workspace.monitor.commit(token)

    triggers = requests.select(
        "property_id",
        col("mae").alias("trigger_mae"),
        col("mape").alias("trigger_mape"),
        col("until_time").alias("next_cursor"),
    )
    return (
        triggers.join(with_test_results(runs), "property_id", "left")
        .select(*triggers.columns, *RUN_RESULTS)
        .fillna(0, ["n_train"])
    )


def truth_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each property's readings have caught up with its last logged prediction."""
    return monitor.check_readiness(*_load_readings_and_log(spark, data_dir))


def alignment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report timestamp misalignment between readings and predictions paired by position."""
    return monitor.audit_alignment(*_load_readings_and_log(spark, data_dir))


def retrain_decision(
    spark: SparkSession, data_dir: str, rule: RetrainRule = DEFAULT_RULE
) -> DataFrame:
    """Decide which properties need retraining, pairing readings and predictions by timestamp.

    Unlike pairing by position, this stays aligned when there are gaps or duplicates.
    """
    cursors = monitor.current_cursors(read_or_empty(spark, data_dir, "monitor_cursors"))
    return monitor.decide_by_time(
        *_load_readings_and_log(spark, data_dir), cursors, rule
    )


def retrain_history(
    spark: SparkSession, data_dir: str, rule: RetrainRule = DEFAULT_RULE
) -> DataFrame:
    """Replay the retraining rule over all logged forecasts, tracking cursors and retrain counts."""
    return monitor.replay_retrain_rule(*_load_readings_and_log(spark, data_dir), rule)


def retrain_limit_sweep(
    spark: SparkSession,
    data_dir: str,
    max_maes: Sequence[float] = (0.025, 0.05, 0.1),
    max_mapes: Sequence[float] = (10, 20, 30),
) -> DataFrame:
    """Count the retrains that each combination of MAE and MAPE thresholds would have triggered."""
    outcomes = monitor.forecast_outcomes(*_load_readings_and_log(spark, data_dir))
    return monitor.sweep_thresholds(outcomes, max_maes, max_mapes)
