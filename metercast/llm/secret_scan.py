"""Credential detection and redaction using only built-in Spark functions.

Known formats are matched by regex. Any other long token is reported as ``random`` unless the
randomness tests reject it. Only matches are shuffled, not texts, unless the findings are too
large to broadcast.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    concat,
    inline,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    rtrim,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from metercast.llm.randomness import filter_random_tokens
from metercast.llm.spans import (
    TEXT_KEY,
    attach_spans,
    merge_spans,
    restore_rows,
    text_key,
)
from metercast.llm.tables import checkpoint_and_cleanup

# The regex for each kind of secret. Their order breaks ties between spans with the same start.
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)"
    ),
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
    "random": r"[A-Za-z0-9+/_-]{20,}={0,2}",
}
MIN_ASSIGNED_LENGTH = 6
# Single-case letters have under five bits of entropy each, so a key needs 24 of them, as with hex.
_SHORT_WORD = r"\A(?:[a-z]{1,23}|[A-Z]{1,23})=*\z"
REDACTION_MARKER = "[REDACTED]"

_RANKS = {kind: rank for rank, kind in enumerate(PATTERNS)}


def scan_secrets(docs: DataFrame, rate: float = 0.01) -> DataFrame:
    """Add ``secrets``, an array of (``kind``, ``start``, ``end``) sorted by start and then kind.

    Each span covers a full match, in zero-based code points with an exclusive end. Spans of the
    same kind never overlap. ``rate`` is the false discovery rate of the randomness tests. Texts are
    scanned in full, null and empty texts have no secrets, and duplicate rows get identical results.
    An existing ``secrets`` column is overwritten.
    """
    kinds = lit(list(PATTERNS))
    secrets = transform(
        "spans",
        lambda span: struct(
            kinds[span["rank"]].alias("kind"),
            *(span[field].alias(field) for field in ("start", "end")),
        ),
    )
    spans = _find_secrets(docs, rate).select(*TEXT_KEY, "start", "rank", "end")
    return restore_rows(attach_spans(docs, spans), {"secrets": secrets})


def redact(
    docs: DataFrame, rate: float = 0.01, marker: str = REDACTION_MARKER
) -> DataFrame:
    """Replace each merged span of secrets with one ``marker``, leaving the rest unchanged."""
    # Secrets are ASCII, and slicing by byte offset avoids rescanning the text for every span.
    byte_start = col("first_byte")
    length = col("end") - col("start")
    byte_spans = _find_secrets(docs, rate).withColumns(
        {"start": byte_start, "end": byte_start + length}
    )
    with_spans = attach_spans(docs, merge_spans(byte_spans, TEXT_KEY))
    starts = array_prepend("spans.end", lit(0).cast("long"))
    ends = array_append("spans.start", octet_length("text").cast("long"))

    def extract_gaps(data: Column) -> Column:
        return zip_with(
            starts, ends, lambda a, b: substring(data, a + 1, b - a).cast("string")
        )

    redacted = array_join(
        transform(array(col("text").cast("binary")), extract_gaps)[0], marker
    )
    text = when(size("spans") > 0, redacted).otherwise(col("text"))
    return restore_rows(with_spans, {"text": text})


def _find_secrets(docs: DataFrame, rate: float) -> DataFrame:
    """Return one row per secret, excluding random tokens contained in a known-format match."""
    matches = checkpoint_and_cleanup(_find_pattern_matches(docs))
    rank = col("rank")
    is_candidate = rank == _RANKS["random"]
    value = regexp_extract("token", PATTERNS["assign"], 2)
    is_known_format = ~is_candidate & (
        (rank != _RANKS["assign"]) | (F.length(value) >= MIN_ASSIGNED_LENGTH)
    )
    needs_test = is_candidate & ~col("token").rlike(_SHORT_WORD)
    unpadded = matches.where(needs_test).withColumn("token", rtrim("token", lit("=")))
    window = Window.partitionBy(*TEXT_KEY).orderBy("start", "rank")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        matches.where(is_known_format)
        .unionByName(filter_random_tokens(unpadded, rate))
        .drop("token")
        .withColumn("covered", coalesce(col("end") <= prev_max_end, lit(False)))
        .where(~(is_candidate & col("covered")))
    )


def _find_pattern_matches(docs: DataFrame) -> DataFrame:
    """Return all pattern matches, with offsets from a running sum of match and gap lengths."""

    def extract_matches(kind: str) -> Column:
        def to_match_struct(match: Column, index: Column) -> Column:
            segment = concat(match["gap"], match["token"])
            return struct(
                lit(_RANKS[kind]).alias("rank"),
                index.alias("number"),
                match["token"].alias("token"),
                F.length(segment).alias("n_chars"),
                octet_length(segment).alias("n_bytes"),
            )

        tokens = regexp_extract_all("text", lit(PATTERNS[kind]), 0).alias("token")
        zipped = arrays_zip(split("text", PATTERNS[kind]).alias("gap"), tokens)
        has_match = col("text").rlike(PATTERNS[kind])
        return when(has_match, transform(zipped, to_match_struct)).otherwise(array())

    window = Window.partitionBy(*TEXT_KEY, "rank").orderBy("number")
    length = F.length("token")
    return (
        docs.select(*text_key(), "text")
        .select(*TEXT_KEY, inline(concat(*map(extract_matches, PATTERNS))))
        .where("token IS NOT NULL")
        .distinct()
        .select(
            *TEXT_KEY,
            "rank",
            "token",
            (F.sum("n_chars").over(window) - length).alias("start"),
            F.sum("n_chars").over(window).alias("end"),
            (F.sum("n_bytes").over(window) - length).alias("first_byte"),
        )
    )
