"""Readers for input tables at ``<data_dir>/<name>.parquet``, each a Parquet file or directory."""

from pyspark.sql import DataFrame, SparkSession

from metercast.sources import folders
from metercast.sources.literals import empty_frame
from metercast.sources.schemas import SCHEMAS


def _table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. A missing table raises an error."""
    return spark.read.schema(SCHEMAS[name]).parquet(_table_path(data_dir, name))


def read_inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables and return them in the order given."""
    return [read_input(spark, data_dir, name) for name in names]


def read_or_empty(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, or return an empty DataFrame with its schema if it doesn't exist yet."""
    if folders.exists(spark, _table_path(data_dir, name)):
        return read_input(spark, data_dir, name)
    return empty_frame(spark, SCHEMAS[name])


def stream_input(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int | None = None,
    optional: bool = False,
) -> DataFrame:
    """Read a table's existing and newly added files as a stream.

    If ``optional`` is set, the table doesn't have to exist yet.
    """
    location = _table_path(data_dir, name)
    if not optional and not folders.exists(spark, location):
        raise FileNotFoundError(location)
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if folders.is_folder(spark, location):
        return reader.parquet(location)
    # The streaming file source needs a directory or glob, so match a single file with a glob.
    return reader.parquet(_table_path(data_dir, f"{{{name}}}"))
