"""Helpers for half-open text spans ``[start, end)``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    size,
    sort_array,
    struct,
    xxhash64,
)

from metercast.llm.tables import broadcast_if_small

# The join key includes a hash of the text because ids may be null or shared by different texts.
TEXT_KEY = ("id_key", "text_key")


def text_key() -> list[Column]:
    """Return the ``TEXT_KEY`` columns, which are never null."""
    id_key = coalesce(col("doc_id").cast("long"), lit(2**63 - 1))
    return [id_key.alias("id_key"), xxhash64("text").alias("text_key")]


def merge_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent spans for each key."""
    window = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn("opens", coalesce(col("start") > prev_max_end, lit(True)))
        .withColumn("run", count_if("opens").over(window))
        .groupBy(*keys, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )


def attach_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return each input ``row`` as a struct, with its ``text`` and sorted ``spans``, if any."""
    span_struct = struct(*(name for name in spans.columns if name not in TEXT_KEY))
    spans_by_text = spans.groupBy(*TEXT_KEY).agg(
        sort_array(collect_list(span_struct)).alias("spans")
    )
    return (
        docs.select(struct("*").alias("row"), *text_key())
        .join(broadcast_if_small(spans_by_text, size("spans")), list(TEXT_KEY), "left")
        .select("row", "row.text", coalesce("spans", array()).alias("spans"))
    )


def restore_rows(with_spans: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Unpack the rows of :func:`attach_spans`, with ``columns`` added or replaced."""
    row = col("row")
    for name, column in columns.items():
        row = row.withField(name, column)
    return with_spans.select(row.alias("row")).select("row.*")
