"""Readers for delimited text files on any file system. A missing path raises an error."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    count,
    first,
    lit,
    min_by,
    monotonically_increasing_id,
    raise_error,
    regexp_replace,
    shiftrightunsigned,
    trim,
    when,
    xxhash64,
)

from metercast.functions import delimited
from metercast.operators.joins import broadcast_if_small
from metercast.operators.ordering import number_all
from metercast.operators.uploads import (
    READINGS_FOLDER,
    READINGS_HEADER,
    to_raw_readings,
)
from metercast.session import materialize


def _read_csv_with_header(
    spark: SparkSession, location: str, separator: str, mode: str
) -> DataFrame:
    """Read all columns as strings, rejecting files whose header differs from the first file's."""
    options = {
        "escape": '"',
        "enforceSchema": False,
        "columnPruning": False,
        "mode": mode,
    }
    return spark.read.options(**options).csv(location, sep=separator, header=True)


def _modified_at() -> Column:
    return col("_metadata.file_modification_time").cast("timestamp_ntz")


def _file_id() -> Column:
    return shiftrightunsigned(xxhash64("_metadata.file_path"), 1)


def read_readings_csv(spark: SparkSession, location: str) -> DataFrame:
    """Read CSV files of any size as raw readings, failing on any malformed line.

    Columns are matched by header name, ``seq`` is ordered by file path and line, and the file
    modification time is used as each row's append time.
    """

    def parse_column(header_name, data_type):
        text = trim(coalesce(header_name, lit("")))
        value = delimited.parse_field(text, data_type)
        parse_error = raise_error(concat(lit(f"bad {header_name}: "), text))
        return when(delimited.is_valid_field(text, value, data_type), value).otherwise(
            parse_error
        )

    lines = _read_csv_with_header(spark, location, ",", "FAILFAST").select(
        *(
            parse_column(header_name, data_type).alias(name)
            for header_name, name, data_type in READINGS_HEADER
        ),
        _modified_at().alias("uploaded_at"),
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("line"),
    )
    return to_raw_readings(
        number_all(lines, ["file_path", "file_block_start", "line"], "seq")
    )


def read_delimited(
    spark: SparkSession, location: str, separator: str = ","
) -> DataFrame:
    """Read a delimited file of any size with a header, inferring its schema from all rows.

    Lines with more or fewer fields than the header are skipped.
    """
    raw = _read_csv_with_header(spark, location, separator, "DROPMALFORMED")
    if not raw.columns:
        return raw
    fields = raw.toDF(*(f"field_{i}" for i in range(len(raw.columns))))
    inferred_types = fields.agg(
        *(delimited.infer_type(col(name)) for name in fields.columns)
    ).first()
    typed_columns = map(delimited.as_type, map(col, fields.columns), inferred_types)
    return fields.select(*typed_columns).toDF(*raw.columns)


def read_as_uploads(
    spark: SparkSession,
    location: str,
    folder: str = READINGS_FOLDER,
    separator: str = ",",
) -> DataFrame:
    """Read small files as ``csv_uploads`` rows, using a hash of the file path as the upload ID."""
    return spark.read.text(location, wholetext=True).select(
        _file_id().alias("upload_id"),
        lit(folder).alias("folder"),
        col("_metadata.file_name").alias("object_name"),
        lit(separator).alias("field_sep"),
        _modified_at().alias("uploaded_at"),
        col("value").alias("csv_text"),
    )


def read_file_rows(
    spark: SparkSession, location: str, separator: str = ","
) -> DataFrame:
    """Parse files of any size into ``fields``, using each file's own header (``line_no`` 1).

    Produces the same rows and IDs as reading the files as uploads, but large files are parsed in
    parallel. A line number is the position within a block plus the line count of all preceding
    blocks, so only one count per block is shuffled.
    """
    line = regexp_replace("value", r"\r\z", "")
    lines = materialize(
        spark.read.text(location, lineSep="\n").select(
            _file_id().alias("upload_id"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("row"),
            when(line != "", delimited.split_fields(line, separator)).alias("fields"),
        )
    )
    cumulative_window = Window.partitionBy("upload_id").orderBy("block")
    n_fields = array_size("fields")
    first_width = min_by(n_fields, "row").alias("first_width")
    blocks = (
        lines.groupBy("upload_id", "block")
        .agg(count("*").alias("n"), F.max("row").alias("last"), first_width)
        .select(
            "upload_id",
            "block",
            (F.sum("n").over(cumulative_window) - col("last")).alias("offset"),
            first("first_width").over(cumulative_window).alias("header_width"),
        )
    )
    return (
        lines.join(broadcast_if_small(blocks), ["upload_id", "block"])
        .where(n_fields == col("header_width"))
        .selectExpr("upload_id", "int(row + offset) AS line_no", "fields")
    )
