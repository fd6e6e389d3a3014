"""Tests for fitting an elastic net on each uploaded table's columns. All data is synthetic."""

import math
from itertools import groupby, product
from operator import itemgetter

import numpy as np
import pytest

from metercast.operators import table_fits
from metercast.operators.uploads import parse_delimited_rows
from metercast.plans.tabular import regression_from_files, regression_from_uploads
from metercast.sources.inputs import read_input
from metercast.stores.regressions import UploadRegressionStore
from tests.compare import assert_same_rows, column_values, to_records
from tests.tables import add_files, hour


def upload(upload_id, text, separator=";", folder="lab"):
    metadata = {
        "upload_id": upload_id,
        "folder": folder,
        "object_name": f"{upload_id}.csv",
    }
    return metadata | {"field_sep": separator, "uploaded_at": hour(0), "csv_text": text}


def to_csv_text(header, rows, separator=";"):
    return "\r\n".join(
        [header, *(separator.join(map(repr, row)) for row in rows.tolist())]
    )


def brute_force_elastic_net(x, y, l1, l2):
    """Solve for every coefficient sign pattern and return the weights with the lowest objective."""

    def solve(signs):
        active = np.flatnonzero(signs)
        weights = np.zeros(len(signs))
        gram = x[:, active].T @ x[:, active] + l2 * np.eye(len(active))
        weights[active] = np.linalg.solve(gram, x[:, active].T @ y - l1 * signs[active])
        return weights

    def objective(w):
        return ((y - x @ w) ** 2).sum() / 2 + l1 * abs(w).sum() + l2 * (w**2).sum() / 2

    return min(
        map(solve, map(np.array, product((-1, 0, 1), repeat=x.shape[1]))), key=objective
    )


def assert_optimal(rows, table, target_index, l1=0.25, l2=0.25):
    assert [row["line_no"] for row in rows] == list(range(2, len(table) + 2))
    x = np.delete(table, target_index, axis=1)
    y = table[:, target_index]
    train = np.array([row["split"] == "train" for row in rows])
    assert (~train).sum() == math.ceil(len(rows) / 4)
    x = x - x[train].mean(axis=0)
    y_mean = y[train].mean()
    sqrt_n = train.sum() ** 0.5
    expected = y_mean + x @ brute_force_elastic_net(
        x[train] / sqrt_n, (y[train] - y_mean) / sqrt_n, l1, l2
    )
    assert [row["prediction"] for row in rows] == pytest.approx(expected, abs=1e-6)
    residuals = (expected - y)[~train]
    variance = y[~train].var()
    mse = (residuals**2).mean()
    (metrics,) = {itemgetter("rmse", "mae", "r2")(row) for row in rows}
    r2 = 1 - mse / variance if variance else None
    assert metrics == pytest.approx((mse**0.5, abs(residuals).mean(), r2), abs=1e-5)


@pytest.mark.parametrize(
    ("l1", "l2"), [(0.25, 0.25), (0.0, 0.5), (0.3, 0.0), (0.0, 0.0)]
)
def test_solver_finds_optimum_with_large_correlated_features(l1, l2):
    for seed in range(40):
        rng = np.random.default_rng(seed)
        n_rows = rng.integers(1 if l2 else 6, 12)
        x = (rng.normal(size=(n_rows, 1)) * 30 + rng.normal(size=(n_rows, 4))) * [
            1,
            30,
            30,
            0.1,
        ]
        y = rng.normal(size=n_rows) * 3
        weights = table_fits.active_set_weights(x, y, l1, l2)
        assert weights == pytest.approx(
            brute_force_elastic_net(x, y, l1, l2), rel=1e-5, abs=1e-6
        )


def test_solver_handles_duplicate_constant_and_huge_features():
    a = np.array([1.0, -2.0, 1.0])
    y = np.array([2.0, -4.0, 2.0])
    x = np.column_stack([a, a, 0 * a])
    assert x @ table_fits.active_set_weights(x, y, 0.0, 0.0) == pytest.approx(y)
    assert x * 1e200 @ table_fits.active_set_weights(
        x * 1e200, y, 0.25, 0.25
    ) == pytest.approx(y)


def test_fits_registers_and_reloads_model_per_upload(spark, data, out):
    rng = np.random.default_rng(0)
    tall = rng.normal(size=(3001, 4)) * [100, 1, 0.01, 5] + [1e4, 0, 0, 0]
    tall[:, 1] += 0.03 * tall[:, 0] - tall[:, 3]
    wide = rng.normal(size=(5, 6)) * 20
    two_rows = np.array([[1.0, 4.0], [2.0, 6.0]])
    uploads = [
        upload(1, to_csv_text('\ufeff"a;b";"quality";x.y;x.y', tall)),
        upload(2, to_csv_text("quality,a,b,c,Quality,", wide, ","), ","),
        upload(
            3,
            to_csv_text("a;quality", two_rows)
            + "\n\n1;NaN\n1e999;2\n 1;2\n;3\n1;2;3\n1d;2\n",
        ),
        upload(4, "a;quality\n1;2\nx;3"),
        upload(5, "quality;a;quality\n1;2;3\n4;5;6"),
        upload(6, "quality\n1\n2"),
        upload(7, "a;Quality\n1;2\n3;4"),
        upload(8, "\na;quality\n1;2\n3;4"),
        upload(9, ""),
        upload(10, "a;quality\n1;2\n3;4", folder="inventory"),
    ]
    result = regression_from_uploads(
        spark, add_files(data, csv_uploads=uploads), out
    ).toArrow()
    rows = sorted(to_records(result), key=itemgetter("upload_id", "line_no"))
    by_upload = {
        key: list(group) for key, group in groupby(rows, itemgetter("upload_id"))
    }
    assert list(by_upload) == [1, 2, 3]
    for group, table, target_index in zip(
        by_upload.values(), (tall, wide, two_rows), (1, 0, 1)
    ):
        assert [row["quality"] for row in group] == table[:, target_index].tolist()
        assert_optimal(group, table, target_index)

    assert_same_rows(regression_from_uploads(spark, data, out), result)
    store = UploadRegressionStore(spark, out)
    versions = store.versions.read().where("upload_id = 1").toArrow()
    assert sorted(column_values(versions, "model_version")) == [1, 2]
    assert column_values(versions, "feature_names") == [["a;b", "x.y", "x.y"]] * 2
    logged_metrics = to_records(
        store.metrics.read().where("upload_id = 3 AND run_name = 'fit-1'")
    )
    expected = {"alpha": 0.5, "l1_ratio": 0.5, "rmse": 2, "mae": 2, "r2": None}
    assert {row["name"]: row["value"] for row in logged_metrics} == expected
    lines = table_fits.parse_numeric_lines(
        parse_delimited_rows(read_input(spark, data, "csv_uploads"))
    )
    predictions_df = table_fits.predict(lines, store.latest()).drop("actual")
    assert_same_rows(predictions_df, result.select(predictions_df.columns))


def test_regression_from_files_accepts_custom_separator_target_and_penalties(
    spark, tmp_path
):
    table = np.random.default_rng(1).normal(size=(30, 3)) @ [
        [1, 2, 0],
        [0, 1, 0],
        [0, -3, 1],
    ]
    (tmp_path / "table.csv").write_text(to_csv_text("a|yield|b", table, "|"))
    result = regression_from_files(
        spark, str(tmp_path), "|", target="yield", alpha=0.1, l1_ratio=1
    )
    assert result.columns[2] == "yield"
    assert_optimal(to_records(result.orderBy("line_no")), table, 1, l1=0.1, l2=0.0)
