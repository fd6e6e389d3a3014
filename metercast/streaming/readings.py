"""Streaming ingestion, deduplication and upserts of meter readings."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by
from pyspark.sql.streaming import StreamingQuery

from metercast.functions.clock import to_epoch_day
from metercast.functions.numbers import finite
from metercast.operators.readings import get_first_arrivals, floored, filter_usable
from metercast.session import materialize, resolve_output_folder
from metercast.sources.inputs import stream_input
from metercast.sources.tables import Table
from metercast.stores.uploads import UploadStore
from metercast.streaming.batches import (
    WEEKLY_PARTITIONING,
    read_matching_partitions,
    merge_into,
    start_foreach_batch,
)

CLEANED_SCHEMA = (
    "seq bigint, property_id bigint, ds timestamp_ntz, y double, temp double, consumption double, "
    "day int"
)
ACTUALS_SCHEMA = (
    "property_id bigint, ds timestamp_ntz, seq bigint, y double, temp double, n_received bigint, "
    "first_appended_at timestamp_ntz, day int"
)

_READING = ("property_id", "ds", "consumption")


def start_ingest(
    uploads: DataFrame, folder: str, follow: bool = False
) -> StreamingQuery:
    """Load each upload's lines into the readings or quarantine table and log it in the ledger."""

    def load_batch(batch: DataFrame, _: str) -> None:
        UploadStore(uploads.sparkSession, folder).load(batch)

    return start_foreach_batch(uploads, load_batch, folder, "ingest", follow)


def stream_ingest_uploads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Ingest each newly uploaded readings file exactly once and return the ingestion ledger."""
    folder = resolve_output_folder(spark, output_dir, "stream-ingest")
    start_ingest(
        stream_input(spark, data_dir, "csv_uploads"), folder, follow
    ).awaitTermination()
    return UploadStore(spark, folder).ledger.read()


def cleaned_readings(spark: SparkSession, folder: str) -> Table:
    """Return the deduplicated readings table, which keeps raw consumption to detect duplicates."""
    return Table(
        spark, f"{folder}/cleaned_readings", CLEANED_SCHEMA, period=WEEKLY_PARTITIONING
    )


def start_cleaning(
    readings: DataFrame, folder: str, follow: bool = False
) -> StreamingQuery:
    """Append readings, deduplicating within each micro-batch and against the stored rows."""
    cleaned = cleaned_readings(readings.sparkSession, folder)

    def append_new_readings(batch: DataFrame, token: str) -> None:
        deduplicated = get_first_arrivals(batch).withColumn("day", to_epoch_day("ds"))
        if cleaned.n_writes():
            deduplicated = materialize(deduplicated)
            existing = read_matching_partitions(cleaned, deduplicated)
            join_condition = [
                deduplicated[name].eqNullSafe(existing[name]) for name in _READING
            ]
            deduplicated = deduplicated.join(existing, join_condition, "left_anti")
        cleaned.append(deduplicated, token)

    return start_foreach_batch(readings, append_new_readings, folder, "clean", follow)


def stream_clean_readings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Clean incoming readings, dropping duplicates no matter how late they arrive."""
    folder = resolve_output_folder(spark, output_dir, "stream-clean")
    readings = stream_input(spark, data_dir, "meter_readings")
    start_cleaning(readings, folder, follow).awaitTermination()
    return cleaned_readings(spark, folder).read().drop("consumption", "day")


def current_actuals(spark: SparkSession, folder: str) -> Table:
    """Return the table holding the latest value for each property and hour."""
    keys = ["day", "property_id", "ds"]
    return Table(
        spark,
        f"{folder}/current_actuals",
        ACTUALS_SCHEMA,
        keys,
        period=WEEKLY_PARTITIONING,
    )


def upsert_actuals(actuals: Table, readings: DataFrame, token: str) -> None:
    """Upsert raw readings into :func:`current_actuals`, keeping the highest ``seq`` per key."""

    def merge_by_key(df):
        return df.groupBy(*actuals.keys).agg(
            F.max("seq").alias("seq"),
            max_by("y", "seq").alias("y"),
            max_by("temp", "seq").alias("temp"),
            F.sum("n_received").alias("n_received"),
            F.min("first_appended_at").alias("first_appended_at"),
        )

    updates = filter_usable(readings).withColumns(
        {
            "day": to_epoch_day("ds"),
            "y": floored("consumption"),
            "temp": finite("temp_outside"),
            "n_received": lit(1),
            "first_appended_at": col("appended_at"),
        }
    )
    merge_into(actuals, updates, merge_by_key, token)


def start_upserting(
    readings: DataFrame, folder: str, follow: bool = False
) -> StreamingQuery:
    """Start the streaming query that upserts readings into :func:`current_actuals`."""
    actuals = current_actuals(readings.sparkSession, folder)
    return start_foreach_batch(
        readings, partial(upsert_actuals, actuals), folder, "upsert", follow
    )


def stream_upsert_actuals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Maintain the latest value per property and hour as late readings and corrections arrive."""
    folder = resolve_output_folder(spark, output_dir, "stream-upsert")
    readings = stream_input(spark, data_dir, "meter_readings")
    start_upserting(readings, folder, follow).awaitTermination()
    return current_actuals(spark, folder).read().drop("day")
