"""Tests for splits, elastic nets and the quality gate against a row-level reference solver."""

import math

import numpy as np
import pandas as pd
import pytest

from metercast.plans import tabular
from metercast.sources.inputs import read_input
from metercast.sources.schemas import LAB_FEATURES
from metercast.sources.tables import Table
from metercast.stores.regressions import RegressionStore
from tests.compare import assert_same_rows, column_values, to_records
from tests.tables import add_files, load

FEATURES = list(LAB_FEATURES)


@pytest.fixture(params=["awkward", "small"])
def tables(request):
    return request.getfixturevalue(request.param)


def complete_samples(data_dir) -> pd.DataFrame:
    samples = (
        load(data_dir, "lab_samples").to_pandas().set_index("sample_id").sort_index()
    )
    return samples[np.isfinite(samples[[*FEATURES, "quality"]]).all(axis=1)]


def proximal_descent(train_df: pd.DataFrame, alpha: float, l1_ratio: float):
    """Fit an elastic net by proximal gradient descent; return its weights and a predict function."""
    x = train_df[FEATURES]
    y = train_df["quality"].to_numpy()
    mean = x.mean()
    std = x.std(ddof=0).where(x.nunique() > 1, 1.0)
    z, weights = ((x - mean) / std).to_numpy(), np.zeros(len(FEATURES))
    step_size = 1 / (len(FEATURES) + alpha)
    for _ in range(200_000):
        gradient = (
            z.T @ (z @ weights + y.mean() - y) / len(y)
            + alpha * (1 - l1_ratio) * weights
        )
        updated = weights - step_size * gradient
        prev_weights = weights
        weights = np.sign(updated) * (
            np.abs(updated) - step_size * alpha * l1_ratio
        ).clip(min=0)
        if np.abs(weights - prev_weights).max() < 1e-12:
            break
    return weights, lambda df: y.mean() + ((df[FEATURES] - mean) / std) @ weights


def approx_metrics(y, prediction):
    mse = ((y - prediction) ** 2).mean()
    expected = [math.sqrt(mse), (y - prediction).abs().mean(), 1 - mse / y.var(ddof=0)]
    return pytest.approx(expected, abs=1e-6)


def test_split_holds_out_a_quarter_per_group_regardless_of_file_layout(
    spark, tables, data, out
):
    samples = load(tables, "lab_samples")
    split = tabular.random_split(spark, tables, out).toArrow()
    for part in (samples.slice(300), samples.slice(0, 300).sort_by("f1")):
        add_files(data, lab_samples=part)
    assert_same_rows(tabular.random_split(spark, data), split)

    merged_df = samples.to_pandas().merge(split.to_pandas())
    upper_half = merged_df.sample_id > merged_df.sample_id.median()
    for key in (merged_df.sample_id * 0, "model_name", "quality", upper_half):
        for _, group in merged_df.groupby(key):
            assert abs((group.split == "test").mean() - 0.25) <= 2.5 / math.sqrt(
                len(group)
            )
    assert_same_rows(Table(spark, f"{out}/sample_splits").read().drop("split"), samples)


def test_elastic_net_matches_reference_solver_and_reloads(spark, tables, out):
    samples = complete_samples(tables)
    weights, predict = proximal_descent(samples, 0.5, 0.5)
    terms = {
        row["term"]: row
        for row in to_records(tabular.fit_elastic_net(spark, tables, out))
    }
    fitted_weights = [terms[name]["weight"] for name in FEATURES]
    assert fitted_weights == pytest.approx(weights, abs=1e-7)
    assert [weight == 0 for weight in fitted_weights] == list(weights == 0)
    assert terms["intercept"]["weight"] == pytest.approx(samples.quality.mean())

    reloaded = RegressionStore(spark, out).load("fit-1")
    scored_df = read_input(spark, tables, "lab_samples").select(
        "sample_id", reloaded.predict()
    )
    predictions = pd.Series(dict(scored_df.collect()))[samples.index]
    assert list(predictions) == pytest.approx(list(predict(samples)), abs=1e-6)


def test_grid_search_trains_on_reference_and_evaluates_on_current_rows(
    spark, awkward, out
):
    samples = complete_samples(awkward)
    train_df, test_df = (
        samples[samples.dataset_role == role] for role in ("reference", "current")
    )
    fits = to_records(tabular.tune_elastic_net(spark, awkward, out))
    assert len({(fit["alpha"], fit["l1_ratio"]) for fit in fits}) == len(fits) == 12
    for fit in fits:
        _, predict = proximal_descent(train_df, fit["alpha"], fit["l1_ratio"])
        assert [fit["rmse"], fit["mae"], fit["r2"]] == approx_metrics(
            test_df.quality, predict(test_df)
        )
        assert (fit["n_train"], fit["n_test"]) == (len(train_df), len(test_df))
    assert [fit for fit in fits if fit["best"]] == [
        min(fits, key=lambda fit: fit["rmse"])
    ]
    assert RegressionStore(spark, out).metrics.read().count() == 12 * 5


def test_grid_search_breaks_ties_by_strongest_penalty(spark, awkward):
    fits = tabular.tune_elastic_net(
        spark, awkward, alphas=[90, 50], l1_ratios=[0.5, 0.9]
    )
    assert fits.where("best").select("alpha", "l1_ratio").collect() == [(90, 0.9)]


def test_quality_gate_evaluates_held_out_rows(spark, tables):
    samples = complete_samples(tables)
    result = (
        tabular.gated_regression(spark, tables)
        .toPandas()
        .set_index("sample_id")
        .sort_index()
    )
    held_out = result.split == "test"
    assert list(result.index) == list(samples.index)
    assert abs(held_out.sum() - len(result) / 4) <= 2 * math.sqrt(len(result))
    _, predict = proximal_descent(samples[~held_out], 0.5, 0.5)
    assert list(result.prediction) == pytest.approx(list(predict(samples)), abs=1e-6)
    gate_results = result[["rmse", "mae", "r2", "passed"]].drop_duplicates()
    ((rmse, mae, r2, passed),) = gate_results.to_numpy()
    assert [rmse, mae, r2] == approx_metrics(
        samples.quality[held_out], result.prediction[held_out]
    )
    assert passed == (rmse <= 0.9 and mae <= 0.8 and r2 <= 0.3)


def test_deploys_only_models_that_pass_quality_gate(spark, awkward, out):
    tabular.gated_regression(
        spark, awkward, out, thresholds={"mae": 9, "never_logged": 9}
    )
    assert RegressionStore(spark, out).live.read().count() == 0

    result = tabular.gated_regression(
        spark,
        awkward,
        out,
        target="f1",
        alpha=0.01,
        thresholds={"r2": 0.3},
        minima=["r2"],
    )
    assert sorted(
        column_values(RegressionStore(spark, out).versions.read(), "model_version")
    ) == [1, 2]
    assert_same_rows(
        Table(spark, f"{out}/live_scores").read().select("sample_id", "prediction"),
        result.where("passed AND split = 'test'").select("sample_id", "prediction"),
    )
    scaled_df = (
        Table(spark, f"{out}/scaled_splits").read().where("split = 'train'").toPandas()
    )
    assert [scaled_df.f8.mean(), scaled_df.f8.std(ddof=0)] == pytest.approx(
        [0, 1], abs=1e-6
    )


@pytest.mark.parametrize("features", [(), ("size",)])
def test_gated_regression_accepts_custom_table(spark, tmp_path, out, features):
    houses = pd.DataFrame(
        {"house": [f"h{n}" for n in range(80)], "size": np.arange(80.0)}
    )
    houses = houses.assign(
        age=np.arange(80) % 7, price=3 * houses["size"] - np.arange(80) % 7
    )
    houses.to_parquet(path := f"{tmp_path}/houses.parquet")
    options = {
        "table": path,
        "key": "house",
        "features": features,
        "thresholds": {"rmse": 0.01},
    }
    result = tabular.gated_regression(
        spark, "", out, "price", alpha=1e-9, **options
    ).toPandas()
    assert sorted(result.house) == sorted(houses.house)
    assert set(result.passed) == {not features}
    assert np.allclose(result.prediction, result.price, atol=4 if features else 1e-4)


def test_classify_instances_accepts_custom_model(spark, awkward):
    result = tabular.classify_instances(
        spark,
        awkward,
        load=lambda artifact: len(artifact["weights"]),
        predict=lambda n_classes, x: {"n_classes": n_classes, "total": x.sum(axis=1)},
        result_schema="n_classes int, total double",
    )
    outcomes = set(result.where("status = 'ok'").select("n_classes", "total").collect())
    assert outcomes == {(3, 3.5), (3, -300), (3, -1)}
