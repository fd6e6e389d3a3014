"""Randomness test p-values and rejection thresholds match the textbook formulas."""

import math
import random
from collections import Counter, defaultdict
from itertools import groupby, pairwise
from statistics import NormalDist, fmean, pvariance

from metercast.llm.randomness import (
    ENCODINGS,
    STRATUM_KEY,
    rejection_thresholds,
    with_p_values,
)
from tests.llm.corpus import (
    make_df,
    sort_rows,
    generate_text,
    collect_tuples,
    split_words,
)

# English letters in descending order of frequency.
LETTERS_BY_FREQUENCY = "etaoinsrhldcumfpgwybvkxjqz"


def normal_upper_tail(z):
    return NormalDist().cdf(-z)


def kind(character):
    return character.islower(), character.isupper()


def uniformity_p_value(observed, probabilities):
    counts = Counter(observed)
    n = len(observed)
    dof = len(probabilities) - 1
    chi_square = sum(
        (counts[category] - n * p) ** 2 / (n * p)
        for category, p in probabilities.items()
    )
    variance = 2 / (9 * dof)
    return normal_upper_tail(
        (math.cbrt(chi_square / dof) - 1 + variance) / math.sqrt(variance)
    )


def reference_p_value(token):
    alphabet = next(
        charset for charset in ENCODINGS.values() if set(token) <= set(charset)
    )
    n, alphabet_size = len(token), len(alphabet)
    p_values = [uniformity_p_value(token, dict.fromkeys(alphabet, 1 / alphabet_size))]

    centred = [
        alphabet.index(character) - (alphabet_size - 1) / 2 for character in token
    ]
    serial_z = (
        sum(a * b for a, b in pairwise(centred))
        / pvariance(range(alphabet_size))
        / math.sqrt(n - 1)
    )
    p_values.append(2 * normal_upper_tail(abs(serial_z)))

    token_ranks, alphabet_ranks = (
        [LETTERS_BY_FREQUENCY.index(c.lower()) for c in text if c.isalpha()]
        for text in (token, alphabet)
    )
    if token_ranks:
        std_error = math.sqrt(pvariance(alphabet_ranks) / len(token_ranks))
        p_values.append(
            normal_upper_tail((fmean(alphabet_ranks) - fmean(token_ranks)) / std_error)
        )

    class_probs = {
        char_class: count / alphabet_size
        for char_class, count in Counter(map(kind, alphabet)).items()
    }
    if len(class_probs) > 1:
        sum_p2, sum_p3 = (
            sum(p**power for p in class_probs.values()) for power in (2, 3)
        )
        variance = (n - 1) * sum_p2 * (1 - sum_p2) + 2 * (n - 2) * (sum_p3 - sum_p2**2)
        excess_runs = len(list(groupby(token, kind))) - 1 - (n - 1) * (1 - sum_p2)
        p_values.append(2 * normal_upper_tail(abs(excess_runs) / math.sqrt(variance)))
        p_values.append(uniformity_p_value(list(map(kind, token)), class_probs))

    neg_log_sum = -sum(math.log(max(p, 1e-100)) for p in p_values)
    series = sum(neg_log_sum**k / math.factorial(k) for k in range(len(p_values)))
    return max(math.exp(-neg_log_sum) * series, 1e-15)


def test_p_values_and_thresholds_match_reference_formulas(spark):
    # All keys and identifiers are synthetic.
    rng = random.Random(0)
    lengths = (20, 24, 31, 32, 50, 200)
    tokens = {
        "".join(rng.choices(alphabet, k=n))
        for alphabet in ENCODINGS.values()
        for n in lengths
    }
    tokens |= {
        "".join(w.strip(".,") for w in split_words(generate_text(seed, 5)))
        for seed in range(30)
    }
    tokens |= {"0123456789abcdef" * 2, "getUserAccountBalanceById"}
    result_df = with_p_values(
        make_df(spark, [(token,) for token in tokens], "token string")
    )
    rows = collect_tuples(result_df, "token", *STRATUM_KEY, "p_value")
    strata = defaultdict(list)
    assert {row[0] for row in rows} == tokens
    for token, encoding, length_class, p_value in rows:
        # Rounding up adds at most 0.05 to log10(p); the normal tails are approximated.
        assert 0.98 <= p_value / reference_p_value(token) <= 1.02 * 10**0.05
        strata[encoding, length_class].append(p_value)

    thresholds = {
        stratum: p_value
        for stratum, p_values in strata.items()
        for rank, p_value in enumerate(sorted(p_values), 1)
        if p_value <= 0.05 * rank / len(p_values)
    }
    schema = "token string, encoding string, length_class long, p_value double"
    result_df = rejection_thresholds(make_df(spark, rows + rows[:20], schema), 0.05)
    assert thresholds and collect_tuples(result_df) == sort_rows(
        (*key, threshold) for key, threshold in thresholds.items()
    )
