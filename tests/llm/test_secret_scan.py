"""Detected secret spans match a Python regex reference. All credentials here are fake."""

import hashlib
import random
import re
import string

import numpy as np
import pytest

from metercast.llm import randomness, secret_scan
from metercast.llm.queries import secret_findings
from tests.llm.corpus import (
    make_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    collect_tuples,
    with_conflicting_columns,
)

KEY = "AKIA" + "EXAMPLE0" * 2
DIGEST = "0123456789abcdef01234567"
TEXTS = [
    f"😀 é password=hunter22 and API_KEY\" : '{DIGEST}' {KEY}",
    "token=token: abcdefgh, secret=12345 passwd:\tlongenough PassWd = a.b-c_ ſecret=abcdefg",
    f"{KEY[:-1]} {DIGEST[1:]} x{KEY}{KEY}z {DIGEST.upper()} {DIGEST * 3}",
    f"apikey={KEY}",
    f"{generate_text(1, 20_000)} 漢 token={DIGEST} " + f"ü {KEY} " * 500,
]
ORDINARY_TOKENS = [
    "getCustomerAccountBalance2024",
    "test_read_parquet_with_3_partitions",
    "2024-05-17-quarterly-report-final",
    "src/main/resources/log4j2",
    "123e4567-e89b-12d3-a456-426614174000",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "A1" * 16,
    "ORDER00000000000000000042",
    "Donaudampfschifffahrtsgesellschaft",
]


def match_known_patterns(text):
    keyword_pattern = "(password|passwd|secret|token|api_?key)"
    assignment_pattern = (
        keyword_pattern + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    )
    matches = [
        *(
            ("assign", m)
            for m in re.finditer(assignment_pattern, text or "", re.I | re.A)
            if len(m[2]) >= 6
        ),
        *(
            ("access", m)
            for m in re.finditer("AKIA[A-Z0-9]+", text or "")
            if len(m[0]) >= 20
        ),
        *(("hex", m) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 24),
    ]
    return sorted(
        ((kind, *match.span()) for kind, match in matches), key=lambda span: span[1]
    )


@pytest.fixture(scope="module")
def random_tokens():
    rng = random.Random(0)
    alphabets = list(randomness.ENCODINGS.values()) * 40
    return [
        "".join(rng.choices(alphabet, k=rng.randint(24, 80))) for alphabet in alphabets
    ]


def test_report_matches_regex_reference(spark, tmp_path):
    rows = [
        *enumerate(TEXTS),
        (0, TEXTS[0]),
        (0, TEXTS[2]),
        (None, TEXTS[3]),
        *make_edge_case_rows(),
    ]
    make_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = []
    for doc_id, text in rows:
        spans = match_known_patterns(text)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    actual = [
        (
            *row,
            ",".join(
                span for span in spans.split(",") if not span.startswith("random")
            ),
        )
        for *row, spans in collect_tuples(secret_findings(spark, tmp_path))
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_detects_random_tokens_and_ignores_ordinary_tokens(spark, random_tokens):
    texts = [f"sée {token}, here" for token in ORDINARY_TOKENS + random_tokens]
    docs = with_conflicting_columns(
        make_df(spark, list(enumerate(texts))), "secrets", "token", "spans"
    )
    spans_by_text = dict(
        collect_tuples(secret_scan.scan_secrets(docs), "text", "secrets")
    )
    assert not any(spans_by_text[text] for text in texts[: len(ORDINARY_TOKENS)])
    full_matches = [
        t
        for t in texts
        if any((s["start"], s["end"]) == (4, len(t) - 6) for s in spans_by_text[t])
    ]
    assert len(full_matches) >= 0.97 * len(random_tokens)


def test_detects_alphabetic_keys_and_ignores_long_words_and_identifiers(spark):
    rng = random.Random(1)
    key_formats = [
        (string.ascii_letters, 32),
        (string.ascii_lowercase, 32),
        (string.ascii_letters, 20),
    ]
    keys = {"".join(rng.choices(alphabet, k=n)) for alphabet, n in key_formats * 200}
    vocabulary = "abstract handler session manager factory request context default listener stream"
    word_samples = [rng.sample(vocabulary.split(), 4) for _ in range(100)]
    non_secrets = {
        separator.join(words)
        for words in word_samples
        for separator in ("", "_", "/", "-")
    }
    non_secrets |= {"".join(map(str.title, words)) for words in word_samples} | {
        "-" * 30,
        "1234567890" * 2,
    }
    non_secrets |= {
        "internationalization",
        "antidisestablishmentarianism",
        "Donaudampfschifffahrt",
    }
    docs = make_df(spark, list(enumerate(keys | non_secrets)))
    flagged = {
        text
        for text, spans in collect_tuples(
            secret_scan.scan_secrets(docs), "text", "secrets"
        )
        if spans
    }
    assert len(flagged & keys) >= 0.98 * len(keys)
    assert len(flagged & non_secrets) <= 0.01 * len(non_secrets)


def test_random_token_p_values_are_approximately_uniform(spark, random_tokens):
    p_values_df = randomness.with_p_values(
        make_df(spark, list(zip(random_tokens)), "token string")
    )
    p_values = p_values_df.toArrow()["p_value"].to_numpy()
    assert np.quantile(p_values, [0.1, 0.5, 0.9]) == pytest.approx(
        [0.1, 0.5, 0.9], abs=0.11
    )


def test_thresholds_apply_benjamini_hochberg_to_distinct_tokens_per_stratum(spark):
    short_tokens = [("a", 0.02), ("b", 0.07), ("c", 0.074), *[("d", 0.5)] * 9]
    rows = [(token, "hex", 4, p) for token, p in short_tokens] + [("e", "hex", 5, 0.2)]
    p_values_df = make_df(
        spark, rows, "token string, encoding string, length_class long, p_value double"
    )
    assert collect_tuples(randomness.rejection_thresholds(p_values_df, rate=0.1)) == [
        ("hex", 4, 0.074)
    ]


def test_redaction_merges_overlaps_and_preserves_other_data_without_python_udfs(spark):
    rows = [
        (1, TEXTS[0]),
        (1, TEXTS[3]),
        (None, f"{DIGEST}é"),
        (2, " clean "),
        (3, None),
        (4, ""),
    ]
    docs = with_conflicting_columns(make_df(spark, rows), "row")
    redacted_df = secret_scan.redact(docs, marker="#")
    expected_texts = ["😀 é # and #' #", "#", "#é", " clean ", None, ""]
    assert collect_tuples(redacted_df) == sort_rows(
        (row[0], text, "mine") for row, text in zip(rows, expected_texts)
    )
    assert not re.search(
        "Python|Arrow|Pandas", redacted_df._jdf.queryExecution().toString()
    )


def test_empty_table_has_no_secrets(spark):
    assert collect_tuples(secret_scan.scan_secrets(make_df(spark, []))) == []
