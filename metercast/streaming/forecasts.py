"""Serve a stream of forecast requests, and score forecasts as their ground truth arrives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, explode, max_by, when
from pyspark.sql.streaming import StreamingQuery

from metercast.functions import errors
from metercast.functions.clock import to_epoch_day
from metercast.functions.numbers import finite, is_finite
from metercast.operators.narrow_serving import answer_with_pruning
from metercast.operators.readings import floored, filter_usable
from metercast.session import run_concurrently, materialize, resolve_output_folder
from metercast.settings import HORIZON
from metercast.sources.inputs import stream_input
from metercast.sources.tables import Table
from metercast.stores.forecasts import ForecastStore
from metercast.stores.workspace import Workspace
from metercast.streaming.batches import (
    WEEKLY_PARTITIONING,
    read_matching_partitions,
    merge_into,
    start_foreach_batch,
)

ERRORS_SCHEMA = (
    "property_id bigint, origin timestamp_ntz, n_points bigint, n_pairs bigint, mae double, "
    "mape double, complete boolean"
)

_FORECAST = ["property_id", "origin"]
_HOUR = ["property_id", "ds"]


def start_serving(
    requests: DataFrame, data_dir: str, folder: str, follow: bool = False
) -> StreamingQuery:
    """Serve each request once. Every batch reloads the tables, so new models take effect.

    Bucketing the readings by property costs more than one full scan, so the first batch scans for
    the histories it needs. Later batches read only the requested properties' buckets.
    """
    spark = requests.sparkSession
    store = ForecastStore(spark, folder)

    def predict(batch_requests: DataFrame) -> DataFrame:
        workspace = Workspace(spark, data_dir, folder)
        inputs = (
            workspace.readings(),
            workspace.outlooks(),
            workspace.models.all_models(),
        )
        load_readings = workspace.readings_of if store.answers.n_writes() else None
        return answer_with_pruning(
            batch_requests, *inputs, workspace.holidays, load_readings
        )

    def serve_batch(batch: DataFrame, token: str) -> None:
        store.serve(batch, predict, token)

    return start_foreach_batch(requests, serve_batch, folder, "serve", follow)


def stream_serve_forecasts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Serve forecast requests as they arrive, and return the resulting prediction log."""
    folder = resolve_output_folder(spark, output_dir, "stream-serve")
    requests = stream_input(spark, data_dir, "forecast_requests")
    start_serving(requests, data_dir, folder, follow).awaitTermination()
    log = ForecastStore(spark, folder).log.read()
    return log.select("request_id", "step", *_FORECAST, "ds", "yhat", "model_version")


class ErrorTracker:
    """Tracks the latest hourly actuals and forecast points, and each forecast's ``errors``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        hour_schema = (
            "property_id bigint, ds timestamp_ntz, day int, seq bigint, value double"
        )
        keys = ["day", *_HOUR]
        self.actuals = Table(
            spark,
            f"{folder}/scored_actuals",
            hour_schema,
            keys,
            period=WEEKLY_PARTITIONING,
        )
        point_schema = f"{hour_schema}, origin timestamp_ntz"
        keys = [*keys, "origin"]
        self.points = Table(
            spark,
            f"{folder}/scored_points",
            point_schema,
            keys,
            period=WEEKLY_PARTITIONING,
        )
        # A forecast is stored under its origin day; ``days`` lists the days its points cover.
        error_schema = f"{ERRORS_SCHEMA}, day int, days array<int>"
        keys = ["day", *_FORECAST]
        self.errors = Table(
            spark,
            f"{folder}/forecast_errors",
            error_schema,
            keys,
            period=WEEKLY_PARTITIONING,
        )

    def update(self, batch: DataFrame, token: str) -> None:
        """Upsert a batch of readings and log rows, and rescore the affected forecasts."""
        is_logged = col("origin").isNotNull()
        measured = filter_usable(batch.where(~is_logged).drop("ds")).withColumns(
            {"day": to_epoch_day("ds"), "value": floored("consumption")}
        )
        predicted = batch.where(is_logged).withColumns(
            {
                "day": to_epoch_day("ds"),
                "seq": when(is_finite("yhat"), col("seq")),
                "value": finite("yhat"),
            }
        )
        run_concurrently(
            self.spark,
            lambda: _upsert_latest(self.actuals, measured, token),
            lambda: _upsert_latest(self.points, predicted, token),
        )
        if self.errors.n_writes():
            points = materialize(self._points_of_touched_forecasts(token))
            actuals = read_matching_partitions(self.actuals, points)
        else:
            points = self.points.read()
            actuals = self.actuals.read()
        self.errors.append(_compute_forecast_errors(points, actuals), token)

    def _points_of_touched_forecasts(self, token: str) -> DataFrame:
        changed = self.actuals.read_write(token)
        remeasured = read_matching_partitions(self.points, changed).join(
            changed, _HOUR, "left_semi"
        )
        points = remeasured.unionByName(self.points.read_write(token))
        affected = materialize(points.select(*_FORECAST, "day").distinct())
        scored = read_matching_partitions(
            self.errors, affected.select(to_epoch_day("origin").alias("day"))
        )
        days = scored.join(affected, _FORECAST, "left_semi").select(
            explode("days").alias("day")
        )
        stored = read_matching_partitions(
            self.points, days.union(affected.select("day"))
        )
        return stored.join(affected, _FORECAST, "left_semi")


def _upsert_latest(table: Table, updates: DataFrame, token: str) -> None:
    def get_latest_per_key(versions):
        return versions.groupBy(*table.keys).agg(
            F.max("seq").alias("seq"), max_by("value", "seq").alias("value")
        )

    merge_into(table, updates, get_latest_per_key, token)


def _compute_forecast_errors(points: DataFrame, actuals: DataFrame) -> DataFrame:
    return (
        points.withColumnRenamed("value", "yhat")
        .join(actuals.select(*_HOUR, col("value").alias("y")), _HOUR, "left")
        .groupBy(*_FORECAST)
        .agg(
            count("yhat").alias("n_points"),
            errors.pair_count().alias("n_pairs"),
            errors.mae().alias("mae"),
            errors.mape().alias("mape"),
            collect_set("day").alias("days"),
        )
        .withColumns(
            {"complete": col("n_pairs") >= HORIZON, "day": to_epoch_day("origin")}
        )
    )


def start_scoring(
    readings: DataFrame, log: DataFrame, folder: str, follow: bool = False
) -> StreamingQuery:
    """Keep every forecast's errors up to date, whether predictions or actuals arrive first."""
    measured = readings.select("seq", "property_id", "reading_time", "consumption")
    combined = measured.unionByName(log, allowMissingColumns=True)
    tracker = ErrorTracker(combined.sparkSession, folder)
    return start_foreach_batch(combined, tracker.update, folder, "score", follow)


def stream_forecast_errors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Score each forecast against the readings so far, and rescore it when either changes."""
    folder = resolve_output_folder(spark, output_dir, "stream-errors")
    readings = stream_input(spark, data_dir, "meter_readings")
    log = stream_input(spark, data_dir, "prediction_log")
    start_scoring(readings, log, folder, follow).awaitTermination()
    return ErrorTracker(spark, folder).errors.read().drop("day", "days")
