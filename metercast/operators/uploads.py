"""Parsing, validation and schema inference for uploads: one row per file, text in ``csv_text``."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    get,
    inline_outer,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    trim,
    when,
)

from metercast.functions import delimited
from metercast.functions.delimited import split_fields, split_lines
from metercast.session import spread

READINGS_FOLDER = "readings"

# Fields of a readings file, as (header name, target column name, field kind).
READINGS_HEADER = (
    ("Time", "ds", "time"),
    ("Property_id", "property_id", "count"),
    ("Consumption", "y", "measure"),
    ("Temp_outside", "temp", "measure"),
    ("Year", "cal_year", "count"),
    ("Month", "cal_month", "count"),
    ("Day", "cal_day", "count"),
    ("Hour", "cal_hour", "count"),
)
LINE_STATUSES = ("ok", "bad_header", "bad_shape", "bad_value")

SEPARATORS = (",", ";")

_LINES_PER_CHUNK = 1024


def _split_into_line_chunks(uploads: DataFrame) -> DataFrame:
    """Split files into chunks of ``lines`` and repartition to parse large files in parallel."""
    passthrough_cols = [column for column in uploads.columns if column != "csv_text"]
    chunk_starts = sequence(lit(1), size("lines"), lit(_LINES_PER_CHUNK))
    chunks = transform(
        chunk_starts,
        lambda start: struct(
            start.alias("first_line"),
            F.slice("lines", start, _LINES_PER_CHUNK).alias("lines"),
        ),
    )
    chunked_uploads = (
        uploads.select(*passthrough_cols, split_lines("csv_text").alias("lines"))
        .select(
            *passthrough_cols, col("lines")[0].alias("header"), chunks.alias("chunks")
        )
        .select(*passthrough_cols, "header", inline_outer("chunks"))
    )
    return spread(chunked_uploads, ["upload_id", "first_line"])


def _non_empty_lines(chunks: DataFrame) -> DataFrame:
    passthrough_cols = [column for column in chunks.columns if column != "lines"]
    return (
        chunks.select(*passthrough_cols, posexplode("lines").alias("offset", "line"))
        .where(col("line") != "")
        .withColumn("line_no", col("first_line") + col("offset"))
    )


def _with_header_layout(chunks: DataFrame) -> DataFrame:
    """Add field positions, the field count, and whether each required field occurs exactly once."""
    header = col("header")
    layout = {"width": size(header)}
    header_checks = []
    for header_name, name, _ in READINGS_HEADER:
        layout[f"{name}_at"] = (array_position(header, header_name) - 1).cast("int")
        header_checks.append(
            size(array_remove(header, header_name)) == size(header) - 1
        )
    layout["header_ok"] = reduce(and_, header_checks)
    return chunks.withColumn("header", split_fields(header, ",")).withColumns(layout)


def parse_readings(uploads: DataFrame) -> DataFrame:
    """Parse readings uploads into one row per data line, with a validation ``status``.

    Columns are resolved by name from each file's header. Lines with status ``ok`` have typed
    values; rejected lines keep their raw text instead.
    """
    files = uploads.where(col("folder") == READINGS_FOLDER)
    chunks = _with_header_layout(
        _split_into_line_chunks(files.select("upload_id", "uploaded_at", "csv_text"))
    )
    raw_cols, parsed_cols, field_checks = {}, {}, []
    for _, name, kind in READINGS_HEADER:
        raw_cols[f"{name}_text"] = trim(get("fields", f"{name}_at"))
        parsed_cols[name] = delimited.parse_field(col(f"{name}_text"), kind)
        field_checks.append(
            delimited.is_valid_field(col(f"{name}_text"), col(name), kind)
        )
    status = (
        when(~col("header_ok"), "bad_header")
        .when(size("fields") != col("width"), "bad_shape")
        .when(reduce(and_, field_checks), "ok")
        .otherwise("bad_value")
    )
    return (
        _non_empty_lines(chunks)
        .where(col("line_no") > 1)
        .withColumn("fields", split_fields("line", ","))
        .withColumns(raw_cols)
        .withColumns(parsed_cols)
        .withColumn("status", status)
        .withColumns(
            {name: when(col("status") == "ok", col(name)) for name in parsed_cols}
        )
        .withColumn("line", when(col("status") != "ok", col("line")))
        .select("upload_id", "uploaded_at", "line_no", "status", "line", *parsed_cols)
    )


def to_raw_readings(lines: DataFrame, *extra_cols: str) -> DataFrame:
    """Map accepted lines with an assigned ``seq`` to the ``meter_readings`` schema."""
    calendar_cols = [name for _, name, _ in READINGS_HEADER if name.startswith("cal_")]
    return lines.selectExpr(
        "seq",
        "property_id",
        "ds AS reading_time",
        "y AS consumption",
        "temp AS temp_outside",
        *(f"try_cast({name} AS int) AS {name}" for name in calendar_cols),
        "uploaded_at AS appended_at",
        *extra_cols,
    )


def ledger(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Count parsed ``lines`` by status for each readings upload, including empty uploads."""
    counts = {
        f"n_{status}": count_if(col("status") == status) for status in LINE_STATUSES
    }
    counts["n_properties"] = count_distinct("property_id")
    upload_stats = lines.groupBy("upload_id").agg(
        *(count.alias(name) for name, count in counts.items()),
        F.min("ds").alias("first_ds"),
        F.max("ds").alias("last_ds"),
    )
    return (
        uploads.where(col("folder") == READINGS_FOLDER)
        .join(upload_stats, "upload_id", "left")
        .select(
            "upload_id",
            "object_name",
            *(coalesce(name, lit(0)).alias(name) for name in counts),
            "first_ds",
            "last_ds",
        )
    )


def parse_delimited_rows(
    uploads: DataFrame, separators: Sequence[str] = SEPARATORS
) -> DataFrame:
    """Return the ``fields`` of each header (line 1) and each line with a matching field count."""

    def split_line(line):
        return coalesce(
            *(
                when(col("field_sep") == sep, split_fields(line, sep))
                for sep in separators
            )
        )

    chunks = _split_into_line_chunks(
        uploads.select("upload_id", "field_sep", "csv_text")
    ).withColumn("width", when(col("header") != "", size(split_line("header"))))
    well_formed = F.filter(
        array(split_line("line")), lambda row: size(row) == col("width")
    )
    return _non_empty_lines(chunks).select(
        "upload_id", "line_no", explode(well_formed).alias("fields")
    )


def infer_columns(rows: DataFrame) -> DataFrame:
    """Infer each upload's column names and types from all :func:`parse_delimited_rows` output."""
    field = col("field")
    is_header = col("line_no") == 1
    cells = rows.select(
        "upload_id", "line_no", posexplode("fields").alias("index", "field")
    )
    profiles = (
        cells.where(~is_header)
        .groupBy("upload_id", "index")
        .agg(
            delimited.infer_type(field).alias("column_type"),
            count_if(field != "").alias("n_values"),
            count_if(field == "").alias("n_empty"),
        )
    )
    return (
        cells.where(is_header)
        .join(profiles, ["upload_id", "index"], "left")
        .select(
            "upload_id",
            (col("index") + 1).alias("pos"),
            field.alias("column_name"),
            coalesce("column_type", lit("string")).alias("column_type"),
            "n_values",
            "n_empty",
        )
        .fillna(0, ["n_values", "n_empty"])
    )


def apply_inferred_schema(
    rows: DataFrame, columns: DataFrame, upload_id: int
) -> DataFrame:
    """Cast one upload's data lines to its inferred ``columns``, collecting only the schema."""
    upload_filter = col("upload_id") == upload_id
    schema_rows = sorted(
        columns.where(upload_filter).collect(), key=lambda column: column.pos
    )
    return rows.where(upload_filter & (col("line_no") > 1)).select(
        *(
            delimited.as_type(get("fields", i), column.column_type).alias(
                column.column_name
            )
            for i, column in enumerate(schema_rows)
        )
    )
