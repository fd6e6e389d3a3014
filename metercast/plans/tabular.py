"""Regression on feature tables, and scoring with saved tabular models."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit
from pyspark.sql.types import NumericType

from metercast.operators import regression, scoring, table_fits
from metercast.operators.drift import BASELINE_ROLE, CURRENT_ROLE, has_role
from metercast.operators.joins import skew_aware_join
from metercast.operators.runs import GATE_THRESHOLDS, passes_gate
from metercast.operators.uploads import parse_delimited_rows
from metercast.session import run_concurrently, materialize, resolve_output_folder
from metercast.sources.files import read_file_rows
from metercast.sources.inputs import read_input, read_inputs
from metercast.sources.literals import empty_frame, literal_frame
from metercast.sources.schemas import LAB_FEATURES
from metercast.sources.tables import Table
from metercast.stores.regressions import RegressionStore, UploadRegressionStore

LABEL = "quality"
LAB_FOLDER = "lab"

SCALERS_SCHEMA = "model_name string, centres array<double>, spreads array<double>"
TUNING_SCHEMA = (
    "alpha double, l1_ratio double, n_train bigint, n_test bigint, rmse double, mae double, "
    "r2 double, best boolean"
)

_VERDICT = {"rmse": "double", "mae": "double", "r2": "double", "passed": "boolean"}


def _read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "lab_samples")


def _read_complete_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return regression.filter_finite_rows(
        _read_samples(spark, data_dir), [*LAB_FEATURES, LABEL]
    )


def random_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Assign the samples to a reproducible random 75/25 train/test split.

    Overwrites ``sample_splits``, which is partitioned by split.
    """
    split_samples = regression.with_random_split(
        _read_samples(spark, data_dir), "sample_id", seed=seed
    )
    folder = resolve_output_folder(spark, output_dir, "split")
    Table(spark, f"{folder}/sample_splits", partition_by=["split"]).replace(
        split_samples
    )
    return split_samples.select("sample_id", "model_name", "split")


def standardize_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardize each product's features using its baseline rows, and save the ``scalers``."""
    samples = _read_samples(spark, data_dir)
    group_cols = ["model_name"]
    baseline = samples.where(has_role(BASELINE_ROLE))
    scalers = Table(
        spark,
        f"{resolve_output_folder(spark, output_dir, 'scale')}/scalers",
        SCALERS_SCHEMA,
    )
    scalers.replace(regression.fit_scalers(baseline, LAB_FEATURES, group_cols))
    return regression.with_scaled_features(
        samples, scalers.read(), LAB_FEATURES, group_cols
    ).select("sample_id", "model_name", "dataset_role", "scaled", LABEL)


def fit_elastic_net(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    alpha: float = 0.5,
    l1_ratio: float = 0.5,
) -> DataFrame:
    """Fit an elastic net to all complete samples, save it, and return its weights and scaler."""
    summary = regression.moments(
        _read_complete_samples(spark, data_dir), LAB_FEATURES, LABEL
    )
    if summary is None:
        return empty_frame(spark, regression.TERMS_SCHEMA)
    store = RegressionStore(spark, resolve_output_folder(spark, output_dir, "fit"))
    return store.models.read_write(store.save(summary.elastic_net(alpha, l1_ratio)))


def tune_elastic_net(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    alphas: Sequence[float] = (0.01, 0.1, 0.5, 1.0),
    l1_ratios: Sequence[float] = (0.2, 0.5, 0.9),
) -> DataFrame:
    """Grid-search elastic nets, training on baseline samples and evaluating on current samples.

    The entire search takes three scans. Each model's metrics are logged to ``regression_metrics``.
    """
    samples = _read_complete_samples(spark, data_dir)
    summary = regression.moments(
        samples.where(has_role(BASELINE_ROLE)), LAB_FEATURES, LABEL
    )
    if summary is None:
        return empty_frame(spark, TUNING_SCHEMA)
    grid = [
        (float(alpha), float(l1_ratio)) for alpha in alphas for l1_ratio in l1_ratios
    ]
    models = [summary.elastic_net(*params) for params in grid]
    predictions = regression.predict_per_model(
        samples.where(has_role(CURRENT_ROLE)), models, LABEL
    )
    model_metrics = regression.evaluate(predictions, LABEL, ["model_no"]).collect()

    ranked = sorted(
        model_metrics, key=lambda row: (-row.rmse, grid[row.model_no]), reverse=True
    )
    rows = [
        (
            *grid[row.model_no],
            summary.n_rows,
            row.n_test,
            row.rmse,
            row.mae,
            row.r2,
            rank == 0,
        )
        for rank, row in enumerate(ranked)
    ]
    report = literal_frame(spark, rows, TUNING_SCHEMA)
    run_name = concat_ws("-", lit("tune"), "alpha", "l1_ratio")
    store = RegressionStore(spark, resolve_output_folder(spark, output_dir, "tune"))
    store.track(report.withColumn("run_name", run_name))
    return report


def gated_regression(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target: str = LABEL,
    alpha: float = 0.5,
    l1_ratio: float = 0.5,
    thresholds: Mapping[str, float] = GATE_THRESHOLDS,
    minima: Sequence[str] = (),
    table: str | None = None,
    key: str = "sample_id",
    features: Sequence[str] = (),
) -> DataFrame:
    """Split and scale the data, fit an elastic net, and deploy it if it passes the metric gate.

    ``table`` is the path to any Parquet table with a ``key`` column; it defaults to the lab
    samples. ``features`` defaults to all numeric columns except ``key`` and ``target``. Thresholds
    are upper bounds on the test metrics, except those in ``minima``, which are lower bounds.
    A deployed model scores the unscaled test rows and appends the results to ``live_scores``.
    """
    df = spark.read.parquet(table) if table else _read_samples(spark, data_dir)
    numeric_cols = (
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    )
    features = list(features) or [
        name for name in numeric_cols if name not in (key, target)
    ]
    samples = regression.with_random_split(
        regression.filter_finite_rows(df, [*features, target]), key
    )
    summary = regression.moments(
        samples.where(col("split") == "train"), features, target
    )
    if summary is None:
        predictions, verdict = samples.withColumn("prediction", lit(None)), {
            "passed": False
        }
    else:
        model = summary.elastic_net(alpha, l1_ratio)
        predictions = samples.withColumn("prediction", model.predict())
        metrics = regression.evaluate(predictions.where(col("split") == "test"), target)
        missing_metrics = {
            name: lit(None) for name in thresholds if name not in metrics.columns
        }
        gate_result = metrics.withColumns(missing_metrics).withColumn(
            "passed", passes_gate(thresholds, minima)
        )
        verdict = gate_result.first().asDict() | {"alpha": alpha, "l1_ratio": l1_ratio}
        _record_run(
            resolve_output_folder(spark, output_dir, "regression"),
            predictions,
            key,
            model,
            verdict,
        )
    return predictions.select(
        key,
        target,
        "split",
        col("prediction").cast("double"),
        *(
            lit(verdict.get(name)).cast(dtype).alias(name)
            for name, dtype in _VERDICT.items()
        ),
    )


def _record_run(
    folder: str,
    predictions: DataFrame,
    key: str,
    model: regression.LinearModel,
    verdict: dict,
) -> None:
    spark = predictions.sparkSession
    store = RegressionStore(spark, folder)
    run_name = store.save(model)
    test_df = predictions.where(col("split") == "test").withColumn(
        "run_name", lit(run_name)
    )
    log_cols = ["run_name", key, "prediction"]
    scaled = predictions.drop("prediction").withColumns(
        {f.name: f.scaled() for f in model.features}
    )
    run_metrics = spark.range(0, 1, 1, 1).select(
        *(
            lit(value).alias(name)
            for name, value in (verdict | {"run_name": run_name}).items()
        )
    )
    run_concurrently(
        spark,
        lambda: Table(spark, f"{folder}/scaled_splits", partition_by=["split"]).replace(
            scaled
        ),
        lambda: Table(spark, f"{folder}/test_predictions").append(
            test_df.select(*log_cols), run_name
        ),
        lambda: store.track(run_metrics),
        lambda: store.register(run_name),
    )
    if verdict["passed"]:
        store.deploy(run_name)
        Table(spark, f"{folder}/live_scores").append(
            store.score(test_df).select(*log_cols), run_name
        )


def regression_from_uploads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target: str = LABEL,
    alpha: float = 0.5,
    l1_ratio: float = 0.5,
) -> DataFrame:
    """Train, evaluate and register an elastic net for each table uploaded to the ``lab`` folder.

    Every column in a table's header except ``target`` is used as an unscaled feature. Rows with
    values other than finite decimals are dropped, and 25% of the rest are held out. Returns each
    row's prediction with its table's test metrics. A table is skipped unless it has exactly one
    target column, at least one feature and at least two valid rows. Each run registers a new
    version without applying a metric gate.
    """
    uploads = read_input(spark, data_dir, "csv_uploads").where(
        col("folder") == LAB_FOLDER
    )
    return _train_per_upload(
        materialize(parse_delimited_rows(uploads)), output_dir, target, alpha, l1_ratio
    )


def regression_from_files(
    spark: SparkSession,
    location: str,
    separator: str = ";",
    output_dir: str | None = None,
    target: str = LABEL,
    alpha: float = 0.5,
    l1_ratio: float = 0.5,
) -> DataFrame:
    """Train, evaluate and register an elastic net per file, as in ``regression_from_uploads``.

    Each file's header defines its columns. Large files are read and fitted across multiple tasks.
    """
    rows = read_file_rows(spark, location, separator)
    return _train_per_upload(rows, output_dir, target, alpha, l1_ratio)


def _train_per_upload(
    rows: DataFrame, output_dir: str | None, target: str, alpha: float, l1_ratio: float
) -> DataFrame:
    spark = rows.sparkSession
    store = UploadRegressionStore(
        spark, resolve_output_folder(spark, output_dir, "upload-regression")
    )
    headers = materialize(table_fits.parse_header_layouts(rows, target))
    samples = table_fits.with_exact_split(table_fits.parse_numeric_lines(rows))
    run_name = store.save(
        table_fits.fit(samples.where("split = 'train'"), headers, alpha, l1_ratio)
    )
    predictions = materialize(
        table_fits.predict(samples, store.models.read_write(run_name))
    )
    metrics = regression.evaluate(
        predictions.where("split = 'test'"), "actual", ["upload_id"]
    )
    run_metrics = metrics.withColumns({"alpha": lit(alpha), "l1_ratio": lit(l1_ratio)})
    run_concurrently(
        spark,
        lambda: store.track(run_metrics, run_name),
        lambda: store.register(run_name),
    )
    output_cols = [
        "upload_id",
        "line_no",
        col("actual").alias(target),
        "split",
        "prediction",
    ]
    return skew_aware_join(predictions, metrics, ["upload_id"]).select(
        *output_cols, "rmse", "mae", "r2"
    )


def _read_scoring_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    requests, runs = read_inputs(spark, data_dir, "scoring_requests", "training_runs")
    return scoring.with_artifacts(requests, runs)


def score_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the feature vectors of each request with its run's scaler and regression model."""
    return scoring.score_linear(
        _read_scoring_requests(spark, data_dir).where(~scoring.is_classifier())
    )


def classify_instances(
    spark: SparkSession,
    data_dir: str,
    load: Callable = scoring.load_classifier,
    predict: Callable = scoring.classify,
    result_schema: str = scoring.CLASSIFIER_RESULT_SCHEMA,
) -> DataFrame:
    """Classify the feature vectors in classifier requests, using linear weights by default."""
    requests = _read_scoring_requests(spark, data_dir).where(scoring.is_classifier())
    return scoring.score_with_model(requests, load, predict, result_schema)
