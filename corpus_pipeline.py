"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Its
output is written as Parquet to shared storage and read back by the next stage, so losing an
executor recomputes at most part of one stage. Every stage processes texts without truncation and
returns an empty table for empty input. All stages but the last preserve the columns of ``docs``,
including extra columns whose names collide with an operator's own; the last ignores extra columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from metercast.llm import jaccard, packing, passages, quality_classifier, secret_scan
from metercast.llm.queries import END_OF_DOCUMENT, quality_labels
from metercast.llm.tables import read_table
from metercast.llm.tokenizer import WORD_BPE, load_tokenizer
from metercast.session import resolve_output_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the labelled data in ``sf_dir``.

    Null text is scored as empty text, and duplicate rows get the same prediction.
    """
    training_docs = read_table(spark, sf_dir, "documents")
    model = quality_classifier.train(training_docs, quality_labels(spark, sf_dir))
    return quality_classifier.drop_rejected(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity of 5-word shingles, keeping the smallest id.

    Duplicate rows are kept once. Texts without words and rows without an id never match.
    """
    return jaccard.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that also occur in a document with a smaller id.

    Documents that become empty are dropped; those that were already null or empty are kept.
    """
    return _update_char_counts(passages.drop_repeats(docs))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials and random tokens with a marker, preserving all rows and null texts."""
    return _update_char_counts(secret_scan.redact(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack into sequences of 2,048 tokens, with one row per document segment.

    Every row is packed; a null or empty text produces only the end-of-document token.
    """
    return packing.pack_documents(docs, load_tokenizer(WORD_BPE), END_OF_DOCUMENT)


STAGES = [
    ("quality_classifier", filter_quality),
    ("jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each to a new subdirectory named after the stage."""
    output_path = resolve_output_folder(spark, output_dir, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_path}/{name}")
        docs = spark.read.parquet(f"{output_path}/{name}")
    return docs


def _update_char_counts(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", length("text").cast("long"))
