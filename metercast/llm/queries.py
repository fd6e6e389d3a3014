"""Reports that each apply one operator to a full table in ``data_dir``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from metercast.llm import (
    bpe,
    jaccard,
    language,
    neighbours,
    packing,
    passages,
    phrase_dedup,
    quality_classifier,
    quality_rules,
    secret_scan,
)
from metercast.llm.partenum import SimilarityConfig
from metercast.llm.tables import read_table
from metercast.llm.tokenizer import WORD_BPE, load_tokenizer

END_OF_DOCUMENT = 1


def _in_fold(fold: int, n_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _is_quality_holdout() -> Column:
    return _in_fold(1, 3)


def quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality labels for training. One third is held out for evaluation."""
    labels = read_table(spark, data_dir, "labels").where(~_is_quality_holdout())
    return labels.select("doc_id", col("quality").alias("label"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with the additive model and flag the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    model = quality_classifier.train(docs, quality_labels(spark, data_dir))
    return quality_classifier.classify(docs, model).select(
        "doc_id", _is_quality_holdout().alias("held_out"), "score", "predicted"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the thresholds and boosted trees."""
    docs = read_table(spark, data_dir, "documents")
    forest = quality_rules.train(docs, quality_labels(spark, data_dir))
    return quality_rules.judge(docs, forest).select(
        "doc_id", *quality_rules.REPORTED_COUNTS, "base_failed", "kept", "score"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    is_holdout = _in_fold(2, 4)
    return language.identify_language(
        docs, language.train(docs.where(~is_holdout))
    ).select("doc_id", is_holdout.alias("held_out"), "lang_pred", "score", "rejected")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and checksum."""
    docs = read_table(spark, data_dir, "documents")
    chunks = packing.pack_documents(
        docs, load_tokenizer(WORD_BPE, tokenizer_dir), END_OF_DOCUMENT
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
    )


def jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents, linking pairs whose 3-word shingles have Jaccard similarity >= 0.9."""
    docs = read_table(spark, data_dir, "documents")
    return jaccard.similarity_classes(
        docs, SimilarityConfig(shingle_words=3, threshold=0.9)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also occur in an earlier document."""
    docs = read_table(spark, data_dir, "documents")
    return passages.remove_repeats(docs.select("doc_id", "text"))


def repeated_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that repeat an earlier 20-gram, and hash the remaining text."""
    deduped = phrase_dedup.remove_repeated_phrases(
        read_table(spark, data_dir, "documents")
    )
    normalised = trim(regexp_replace(coalesce("text", lit("")), r"\s\s+|[\t-\r]", " "))
    return deduped.select(
        "doc_id", "n_words", "n_removed", sha2(normalised, 256).alias("kept_sha256")
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokenizer = load_tokenizer(WORD_BPE, tokenizer_dir)
    encoded = bpe.encode(
        read_table(spark, data_dir, "documents"), tokenizer
    ).withColumns(
        {
            "n_tokens": size("ids").cast("long"),
            "ids_sha256": sha2(array_join(col("ids").cast("array<string>"), " "), 256),
        }
    )
    decoded = bpe.decode(encoded, tokenizer)
    return decoded.withColumn("decoded_sha256", sha2("text", 256)).drop("text")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List secrets per document as ``kind:start:end``, with counts and a digest of known formats."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    known_kinds = ("assign", "access", "hex")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return secret_scan.scan_secrets(docs).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in known_kinds
        ),
        sha2(format_spans(filter_by_kind(*known_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ten approximate nearest neighbours for each embedding whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(vectors), vectors.where("vec_id % 100 = 0")
    )
