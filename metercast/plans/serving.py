"""Batch forecast serving job and reports on each of its stages."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from metercast.functions.clock import add_hours
from metercast.operators import outlooks, serving
from metercast.operators.days import actual_days
from metercast.operators.features import holiday_days
from metercast.operators.joins import skew_aware_join
from metercast.operators.readings import prune_to_event_range, hourly_values
from metercast.operators.serving import QUERY_KEY
from metercast.session import materialize, resolve_output_folder
from metercast.settings import HORIZON, N_LAGS
from metercast.sources.inputs import read_input, read_or_empty
from metercast.stores.workspace import Workspace


def _load_parsed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(serving.parse(read_input(spark, data_dir, "forecast_requests")))


def _load_lookback_readings(
    spark: SparkSession, data_dir: str, parsed: DataFrame
) -> DataFrame:
    return prune_to_event_range(
        read_input(spark, data_dir, "meter_readings"), parsed, "origin", N_LAGS
    )


def replace_outlook_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite ``outlook_snapshot`` with each property's latest temperature outlook."""
    folder = resolve_output_folder(spark, output_dir, "outlook")
    snapshot = Workspace(spark, data_dir, folder).outlook_snapshot
    snapshot.replace(
        outlooks.get_latest_issues(read_input(spark, data_dir, "temp_outlooks"))
    )
    return snapshot.read()


def serve_forecasts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return a 24-hour forecast or a rejection status for each request.

    Uses the model that was live at the request's origin. Appends to ``prediction_log``,
    ``replies`` and ``rejected_requests``. The job is idempotent: each request is served once,
    regardless of duplicate deliveries or reruns.
    """
    requests = read_input(spark, data_dir, "forecast_requests")
    workspace = Workspace(
        spark, data_dir, resolve_output_folder(spark, output_dir, "serve")
    )
    workspace.forecasts.serve(
        requests, partial(serving.answer, tables=workspace.serving_tables())
    )
    return serving.explode_steps(workspace.forecasts.answers.read()).select(
        "request_id", "step", "property_id", "status", "ds", "yhat", "model_version"
    )


def parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each request's start time and derive its lookback and horizon bounds."""
    return serving.parse(read_input(spark, data_dir, "forecast_requests")).select(
        "request_id",
        "property_id",
        col("from_date").isNotNull().alias("valid"),
        "from_date",
        "origin",
        add_hours("origin", -N_LAGS).alias("lookback_start"),
        add_hours("origin", HORIZON).alias("horizon_end"),
    )


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request's history and outlook coverage, returning the counts and a status."""
    parsed = _load_parsed_requests(spark, data_dir)
    validated = serving.check_inputs(
        serving.distinct_queries(parsed),
        actual_days(_load_lookback_readings(spark, data_dir, parsed)),
        read_or_empty(spark, data_dir, "temp_outlooks"),
    )
    count_cols = ["n_observed", "span_hours", "n_outlook"]
    return (
        serving.join_to_requests(parsed, validated)
        .select("request_id", *QUERY_KEY, *count_cols, "status")
        .fillna(0, count_cols)
    )


def lookback_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 24 hours of readings up to each request's origin, on an hourly grid."""
    parsed = _load_parsed_requests(spark, data_dir)
    hourly = hourly_values(_load_lookback_readings(spark, data_dir, parsed))
    windows = serving.lookback_rows(serving.distinct_queries(parsed), hourly)
    return skew_aware_join(parsed, windows, QUERY_KEY).select(
        "request_id", "ds", "property_id", "hours_back", "y", "temp"
    )


def future_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's 24 horizon hours with the temperature outlook as of its origin."""
    parsed = _load_parsed_requests(spark, data_dir)
    temp_outlooks = read_or_empty(spark, data_dir, "temp_outlooks")
    frames = parsed.join(
        outlooks.with_outlook(serving.distinct_queries(parsed), temp_outlooks),
        QUERY_KEY,
    )
    return serving.explode_steps(frames, "temps").select(
        "request_id",
        "step",
        "property_id",
        "ds",
        "issued_at",
        col("temps").alias("temp"),
    )


def model_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live model as of each request's origin and the age of its training data."""
    parsed = _load_parsed_requests(spark, data_dir)
    models = read_input(spark, data_dir, "forecast_models")
    live_models = serving.with_live_model(serving.distinct_queries(parsed), models)
    return parsed.join(live_models, QUERY_KEY, "left").select(
        "request_id", *QUERY_KEY, "run_id", "model_version", "age_hours"
    )


def forecast_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each served forecast into trend, seasonality, holiday, weather and lag terms."""
    parsed = _load_parsed_requests(spark, data_dir)
    tables = serving.ServingTables(
        days=actual_days(read_input(spark, data_dir, "meter_readings")),
        outlooks=read_or_empty(spark, data_dir, "temp_outlooks"),
        models=read_input(spark, data_dir, "forecast_models"),
        holidays=holiday_days(read_input(spark, data_dir, "holiday_calendar")),
    )
    inputs = serving.with_weights(
        serving.gather_inputs(serving.distinct_queries(parsed), tables), tables.models
    )
    terms = serving.components(inputs, QUERY_KEY, tables.holidays).dropna(subset="step")
    component_cols = [
        name for name in terms.columns if name not in (*QUERY_KEY, "step")
    ]
    return parsed.join(terms, QUERY_KEY).select(
        "request_id", "step", "property_id", *component_cols
    )


def forecast_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each logged forecast as the column-oriented JSON response that clients expect."""
    return serving.logged_replies(read_input(spark, data_dir, "prediction_log"))


def read_replies(spark: SparkSession, location: str) -> DataFrame:
    """Parse JSON Lines files of (property_id, origin, reply) into one row per forecast hour."""
    schema = "property_id bigint, origin timestamp_ntz, reply string"
    return serving.explode_replies(spark.read.json(location, schema, mode="FAILFAST"))
