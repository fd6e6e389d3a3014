"""Sketch estimates stay within their error bounds, and fingerprints depend only on content."""

import math

import numpy as np
import pytest

from metercast.plans import accuracy, accuracy_sql, drift
from tests.compare import to_records, run_sql
from tests.tables import NAN, add_files, hour, load


@pytest.fixture(params=["awkward", "small"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_error_quantiles_have_rank_error_within_half_a_percent(spark, tables):
    pairs = run_sql(tables, accuracy_sql.ALIGN_BY_TIME).to_pandas()
    rows = to_records(accuracy.error_quantiles(spark, tables))
    assert len(rows) == pairs.property_id.nunique()
    for row in rows:
        errors = sorted(pairs.residual[pairs.property_id == row["property_id"]].abs())
        n = len(errors)
        assert (row["n_pairs"], row["max_error"]) == (n, errors[-1])
        for name, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            min_rank = max(math.floor((quantile - 0.005) * n), 1)
            max_rank = min(math.ceil((quantile + 0.005) * n) + 1, n)
            assert errors[min_rank - 1] <= row[name] <= errors[max_rank - 1]


def test_drift_screen_approximates_exact_ks_statistic(spark, tables):
    samples = load(tables, "lab_samples").to_pandas()
    rows = to_records(drift.feature_drift_screen(spark, tables))
    assert len(rows) == 11
    for row in rows:
        values = samples[row["feature"]][np.isfinite(samples[row["feature"]])]
        ecdfs = []
        for role in ("reference", "current"):
            role_values = np.sort(values[samples.dataset_role == role])
            median = row[f"median_{role}"]
            assert row[f"n_{role}"] == len(role_values)
            assert (
                max((role_values < median).mean(), (role_values > median).mean())
                <= 0.51
            )
            ecdfs.append(
                np.searchsorted(role_values, values, side="right") / len(role_values)
            )
        assert row["ks_estimate"] == pytest.approx(
            np.abs(np.subtract(*ecdfs)).max(), abs=0.005
        )


def test_ks_estimate_is_null_without_reference_data(spark, data):
    add_files(
        data, lab_samples=[{"sample_id": 1, "dataset_role": "current", "f1": 2.0}]
    )
    rows = {
        row[0]: row[1:] for row in drift.feature_drift_screen(spark, data).collect()
    }
    assert (rows["f1"], rows["f2"]) == (
        (0, 1, None, None, 2.0),
        (0, 0, None, None, None),
    )


def test_fingerprint_changes_only_with_content(spark, data):
    a = {"f1": 1.0, "f2": 2.0, "f4": 5.0, "quality": 5}
    b = {"f1": 3.0, "f2": 4.0}
    variants = {
        "original": [a, b],
        "reordered": [b, a],
        "changed": [a | {"quality": 6}, b],
        "columns_swapped": [a | {"f1": 2.0, "f2": 1.0}, b],
        "swapped_with_null": [a | {"f3": 5.0, "f4": None}, b],
        "rows_swapped": [a | {"f1": 3.0}, b | {"f1": 1.0}],
        "null_to_zero": [a | {"f3": 0.0}, b],
        "null_to_nan": [a | {"f3": NAN}, b],
        "two_copies_added": [a, b, b, b],
        "removed": [a],
    }
    rows = [
        row | {"model_name": name}
        for name, variant_rows in variants.items()
        for row in variant_rows
    ]
    samples = [
        row | {"sample_id": i, "sampled_at": hour(i)} for i, row in enumerate(rows)
    ]
    result_df = drift.dataset_fingerprint(spark, add_files(data, lab_samples=samples))
    digests = dict(result_df.select("model_name", "fingerprint").collect())
    assert digests.pop("reordered") == digests["original"]
    assert len(set(digests.values())) == len(variants) - 1
    assert max(map(len, digests.values())) <= 64
