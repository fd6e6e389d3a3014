"""Statistical randomness tests for tokens, implemented with built-in Spark functions.

The null hypothesis is that each character is an independent, uniform draw from the alphabet of the
token's encoding. Keys pass the tests; words, identifiers, paths and counters fail them.
"""

import math
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    array_remove,
    broadcast,
    cbrt,
    ceil,
    coalesce,
    col,
    count_distinct,
    exp,
    factorial,
    floor,
    greatest,
    inline,
    instr,
    length,
    lit,
    log,
    log10,
    log2,
    nvl,
    regexp_count,
    replace,
    size,
    split,
    sqrt,
    struct,
    transform,
    translate,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from metercast.llm.tables import checkpoint_and_cleanup

# The alphabet of each encoding. A token is assigned the first that contains all its characters.
ENCODINGS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "lower": ascii_lowercase,
    "upper": ascii_uppercase,
    "letters": ascii_uppercase + ascii_lowercase,
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
}
STRATUM_KEY = ("encoding", "length_class")

_CHAR_CLASSES = ("[a-z]", "[A-Z]", "[^a-zA-Z]")
# Letters in descending order of frequency in English.
_LETTERS_BY_FREQUENCY = "etaoinsrhldcumfpgwybvkxjqz"
_STEPS_PER_DECADE = 20
_MIN_P_VALUE = 1e-15


def _normal_tail(z: Column) -> Column:
    """Approximate P(Z > z) for z >= 0 to within 0.3% (Börjesson and Sundberg, 1979)."""
    return (
        exp(-(z**2) / 2)
        / math.sqrt(2 * math.pi)
        / (0.661 * z + 0.339 * sqrt(z**2 + 5.51))
    )


def _chi_squared_z(statistic: Column, dof: Column) -> Column:
    """Convert a chi-squared statistic to a z-score (Wilson and Hilferty, 1931)."""
    variance = 2 / (9 * dof)
    return (cbrt(statistic / dof) - 1 + variance) / sqrt(variance)


def _sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, value: acc + nvl(value, lit(0)))


def _symbol_uniformity_z(
    token: Column, alphabet: Column, n: Column, alphabet_size: Column
) -> Column:
    counts = transform(
        split(alphabet, ""), lambda char: n - length(replace(token, char))
    )
    statistic = _sum(transform(counts, lambda count: count**2)) * alphabet_size / n - n
    return _chi_squared_z(statistic, alphabet_size - 1)


def _class_uniformity_z(token: Column, n: Column, class_probs: Column) -> Column:
    """Test character class counts, which are more informative than symbol counts on short tokens."""
    counts = array(*(regexp_count(token, lit(pattern)) for pattern in _CHAR_CLASSES))
    terms = zip_with(
        counts, class_probs, lambda k, p: try_divide((k - n * p) ** 2, n * p)
    )
    return _chi_squared_z(_sum(terms), size(array_remove(class_probs, 0.0)) - 1)


def _letter_frequency_z(token: Column, alphabet: Column) -> Column:
    """Test for bias towards frequent letters, which detects words even if case and digits don't."""

    def get_letter_ranks(text: Column) -> Column:
        letters = split(translate(text, ascii_uppercase, ascii_lowercase), "")
        return array_remove(
            transform(letters, lambda c: instr(lit(_LETTERS_BY_FREQUENCY), c)), 0
        )

    token_ranks = get_letter_ranks(token)
    alphabet_ranks = get_letter_ranks(alphabet)
    mean = _sum(alphabet_ranks) / size(alphabet_ranks)
    variance = (
        _sum(transform(alphabet_ranks, lambda rank: rank**2)) / size(alphabet_ranks)
        - mean**2
    )
    return try_divide(
        size(token_ranks) * mean - _sum(token_ranks), sqrt(size(token_ranks) * variance)
    )


def _runs_z(token: Column, n: Column, class_probs: Column) -> Column:
    """Return the z-score of the number of character class runs, assuming independence."""
    runs = regexp_count(
        token, lit("|".join(f"{pattern}+" for pattern in _CHAR_CLASSES))
    )
    p_same_pair = _sum(transform(class_probs, lambda p: p**2))
    p_same_triple = _sum(transform(class_probs, lambda p: p**3))
    variance = (n - 1) * p_same_pair * (1 - p_same_pair) + 2 * (n - 2) * (
        p_same_triple - p_same_pair**2
    )
    return (runs - 1 - (n - 1) * (1 - p_same_pair)) / sqrt(variance)


def _serial_correlation_z(values: Column, n: Column, alphabet_size: Column) -> Column:
    products = zip_with(
        values, F.slice(values, 2, n), lambda value, next_value: value * next_value
    )
    return _sum(products) / ((alphabet_size**2 - 1) / 12) / sqrt(n - 1)


def with_p_values(tokens: DataFrame) -> DataFrame:
    """Add ``STRATUM_KEY`` and ``p_value`` per ``token``, combining five tests by Fisher's method.

    Tokens must have at least three characters. Those that match no encoding are dropped. P-values
    are rounded up to a logarithmic grid, which keeps them valid and allows counting instead of
    sorting. Inapplicable tests, such as the runs test on a single-class alphabet, are skipped.
    """
    token = col("token")
    alphabet = col("alphabet")
    class_probs = col("shares")
    n = length(token)
    alphabet_size = length(alphabet)
    encoding_matches = (
        when(translate(token, chars, "") == "", struct(lit(name), lit(chars)))
        for name, chars in ENCODINGS.items()
    )
    encoding = inline(array_compact(array(coalesce(*encoding_matches)))).alias(
        "encoding", "alphabet"
    )
    features = {
        "shares": array(
            *(
                regexp_count(alphabet, lit(pattern)) / alphabet_size
                for pattern in _CHAR_CLASSES
            )
        ),
        "values": transform(
            split(token, ""), lambda c: instr(alphabet, c) - (alphabet_size + 1) / 2
        ),
    }
    has_multiple_classes = array_max(class_probs) < 1
    one_sided = {
        "symbols": _symbol_uniformity_z(token, alphabet, n, alphabet_size),
        "classes": when(
            has_multiple_classes, _class_uniformity_z(token, n, class_probs)
        ),
        "letters": _letter_frequency_z(token, alphabet),
    }
    two_sided = {
        "runs": when(has_multiple_classes, _runs_z(token, n, class_probs)),
        "serial": _serial_correlation_z(col("values"), n, alphabet_size),
    }
    tail_probs = {name: _normal_tail(F.abs(name)) for name in one_sided | two_sided}
    p_values = [
        *(
            when(col(name) > 0, tail_probs[name]).otherwise(1 - tail_probs[name])
            for name in one_sided
        ),
        *(2 * tail_probs[name] for name in two_sided),
    ]
    neg_log_sum = col("surprise")
    log_p_values = transform("applied", lambda p: log(greatest(p, lit(1e-100))))
    series = _sum(transform("applied", lambda _, k: neg_log_sum**k / factorial(k)))
    combined_p = greatest(exp(-neg_log_sum) * series, lit(_MIN_P_VALUE))
    rounded_p = 10 ** (ceil(log10(combined_p) * _STEPS_PER_DECADE) / _STEPS_PER_DECADE)
    return (
        tokens.select("*", encoding)
        .withColumns(features)
        .withColumns(one_sided | two_sided)
        .withColumn("applied", array_compact(array(*p_values)))
        .withColumn("surprise", -_sum(log_p_values))
        .withColumns({"length_class": floor(log2(n)), "p_value": rounded_p})
        .select(*tokens.columns, *STRATUM_KEY, "p_value")
    )


def rejection_thresholds(scored: DataFrame, rate: float) -> DataFrame:
    """Return the p-value per stratum at or below which tokens are rejected as non-random.

    Applies the Benjamini-Hochberg procedure to the distinct tokens, limiting the false discovery
    rate to about ``rate``. Stratifying prevents long tokens, which are easy to reject, from
    loosening the threshold for short ones. There are fewer than 400 strata.
    """
    stratum_window = Window.partitionBy(*STRATUM_KEY)
    ecdf = F.sum("count").over(stratum_window.orderBy("p_value")) / F.sum("count").over(
        stratum_window
    )
    return (
        scored.groupBy(*STRATUM_KEY, "p_value")
        .agg(count_distinct(xxhash64("token")).alias("count"))
        .withColumn("share", ecdf)
        .where(col("p_value") <= rate * col("share"))
        .groupBy(*STRATUM_KEY)
        .agg(F.max("p_value").alias("limit"))
    )


def filter_random_tokens(tokens: DataFrame, rate: float) -> DataFrame:
    """Return the rows whose ``token`` passes the randomness tests."""
    scored = checkpoint_and_cleanup(with_p_values(tokens))
    with_thresholds = scored.join(
        broadcast(rejection_thresholds(scored, rate)), list(STRATUM_KEY), "left"
    )
    return with_thresholds.where("p_value > coalesce(limit, 0)").select(*tokens.columns)
