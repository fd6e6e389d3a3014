"""Jobs that ingest uploaded files and raw readings into tables."""

from pyspark.sql import DataFrame, SparkSession

from metercast.operators import readings, uploads
from metercast.session import resolve_output_folder
from metercast.sources import folders
from metercast.sources.inputs import read_input
from metercast.sources.tables import Table
from metercast.stores.uploads import UploadStore
from metercast.stores.workspace import Workspace

UPLOAD_ROWS_SCHEMA = "upload_id bigint, line_no int, fields array<string>"
UPLOAD_COLUMNS_SCHEMA = (
    "upload_id bigint, pos int, column_name string, column_type string, n_values bigint, "
    "n_empty bigint"
)

_HEADED_CSV = {
    "header": "true",
    "escape": '"',
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def ingest_reading_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load uploaded CSV files of readings into a typed table, and quarantine invalid lines.

    Uploads that any job has already loaded into the output directory are skipped. Returns every
    stored line with its status.
    """
    store = UploadStore(spark, resolve_output_folder(spark, output_dir, "ingest"))
    store.load(read_input(spark, data_dir, "csv_uploads"))
    return store.lines().select(
        "upload_id", "line_no", "status", "property_id", "ds", "y", "temp"
    )


def append_daily_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append new uploads to the stored readings, and summarise the added rows per property.

    Input rows missing from the stored ``meter_readings`` table are copied in first. Duplicate rows
    are kept because data is cleaned on read, but uploads that are already stored are skipped.
    """
    workspace = Workspace(
        spark, data_dir, resolve_output_folder(spark, output_dir, "append")
    )
    workspace.uploads.load(read_input(spark, data_dir, "csv_uploads"))
    workspace.store_readings()
    return readings.append_report(workspace.stored_readings.read())


def preprocess_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean raw readings and split each property chronologically into train, valid and test sets.

    Overwrites ``splits``, which contains CSV files with headers in the ``split=train``,
    ``split=valid`` and ``split=test`` partitions.
    """
    folder = resolve_output_folder(spark, output_dir, "preprocess")
    cleaned_df = readings.clean(
        readings.repartition_by_time_range(
            Workspace(spark, data_dir, folder).readings()
        )
    )
    split_df = readings.chronological_split(cleaned_df, in_ranges=True)
    writer = split_df.write.options(**_HEADED_CSV).partitionBy("split")
    folders.publish(spark, folder, "splits", writer.csv)
    return split_df


def _upload_tables(spark: SparkSession, folder: str) -> tuple[Table, Table]:
    return (
        Table(spark, f"{folder}/upload_rows", UPLOAD_ROWS_SCHEMA),
        Table(spark, f"{folder}/upload_columns", UPLOAD_COLUMNS_SCHEMA),
    )


def read_delimited_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse delimited uploads with unknown schemas, and infer each column's name and type.

    Overwrites ``upload_rows`` and ``upload_columns``, the tables that :func:`read_upload` reads.
    """
    rows_table, columns_table = _upload_tables(
        spark, resolve_output_folder(spark, output_dir, "delimited")
    )
    rows_table.replace(
        uploads.parse_delimited_rows(read_input(spark, data_dir, "csv_uploads"))
    )
    columns_table.replace(uploads.infer_columns(rows_table.read()))
    return columns_table.read()


def read_upload(spark: SparkSession, output_dir: str, upload_id: int) -> DataFrame:
    """Read one upload's rows using the schema inferred by :func:`read_delimited_uploads`."""
    rows_table, columns_table = _upload_tables(spark, output_dir)
    return uploads.apply_inferred_schema(
        rows_table.read(), columns_table.read(), upload_id
    )
