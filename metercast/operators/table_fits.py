"""Fitting one elastic-net model per uploaded table, regardless of its schema.

Rows are pre-aggregated within each partition into column means and the R factor of a QR
decomposition. Only these summaries are shuffled, and each is bounded in size by both its input
rows and the square of its column count.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    ceil,
    col,
    concat,
    element_at,
    exists,
    explode,
    lit,
    size,
    transform,
    when,
    xxhash64,
    zip_with,
)

from metercast.functions.delimited import parse_field
from metercast.functions.numbers import array_sum
from metercast.operators.arrow_output import arrow_schema
from metercast.operators.joins import skew_aware_join
from metercast.operators.ordering import with_row_number
from metercast.operators.regression import elastic_net_penalties
from metercast.session import spread

FIT_COLUMNS = (
    "upload_id bigint, n_train bigint, centres array<double>, weights array<double>, "
    "target_mean double"
)

_SUMMARY_SCHEMA = (
    "upload_id bigint, n_rows bigint, means array<double>, factor array<double>"
)
# Fraction of a feature's standard deviation used as damping when there is no L2 penalty, so the
# system stays solvable with collinear features.
_MIN_DAMPING = 1e-7


def parse_header_layouts(rows: DataFrame, target: str) -> DataFrame:
    """Parse ``feature_names`` and the 1-based target position ``target_at`` from each header row.

    Uploads are dropped unless the header has the target exactly once and at least one other column.
    """
    feature_names = array_remove("fields", target)
    return (
        rows.where(col("line_no") == 1)
        .where((size(feature_names) == size("fields") - 1) & (size(feature_names) > 0))
        .select(
            "upload_id",
            lit(target).alias("target"),
            array_position("fields", target).cast("int").alias("target_at"),
            feature_names.alias("feature_names"),
        )
    )


def parse_numeric_lines(rows: DataFrame) -> DataFrame:
    """Parse data lines into ``values``, keeping only lines whose fields are all finite decimals."""
    values = transform("fields", lambda field: parse_field(field, "measure"))
    valid_values = F.filter(
        array(values), lambda line: ~exists(line, lambda x: x.isNull())
    )
    data_lines = rows.where(col("line_no") > 1)
    return data_lines.select(
        "upload_id", "line_no", explode(valid_values).alias("values")
    )


def with_exact_split(
    lines: DataFrame, test_fraction: float = 0.25, seed: int = 0
) -> DataFrame:
    """Add a reproducible random train/test ``split`` per upload, rounding the test size up."""
    hashed_lines = lines.withColumn("draw", xxhash64(lit(seed), "upload_id", "line_no"))
    is_test = col("place") <= ceil(col("place_total") * test_fraction)
    return with_row_number(
        hashed_lines, ["upload_id"], ["draw", "line_no"], "place"
    ).select(*lines.columns, when(is_test, "test").otherwise("train").alias("split"))


def fit(
    train_df: DataFrame, headers: DataFrame, alpha: float, l1_ratio: float
) -> DataFrame:
    """Fit a model on unscaled features for each upload in ``headers`` that has training data.

    ``headers`` is the output of :func:`parse_header_layouts`. Each model predicts
    ``target_mean + sum(weights * (features - centres))``.
    """
    l1, l2 = elastic_net_penalties(alpha, l1_ratio)
    schema = arrow_schema(FIT_COLUMNS)

    def fit_upload(key: tuple, group: pa.Table) -> pa.Table:
        counts = group["n_rows"].to_numpy()
        target_idx = group["target_at"][0].as_py() - 1
        means, between_batch = _centre_rows(np.stack(group["means"].to_numpy()), counts)
        within_batch = np.concatenate(group["factor"].to_numpy()).reshape(
            -1, len(means)
        )
        r = np.linalg.qr(np.vstack([within_batch, between_batch]), "r") / np.sqrt(
            counts.sum()
        )
        weights = active_set_weights(
            np.delete(r, target_idx, axis=1), r[:, target_idx], l1, l2
        )
        model = (
            key[0].as_py(),
            counts.sum(),
            np.delete(means, target_idx),
            weights,
            means[target_idx],
        )
        return pa.table([[value] for value in model], schema=schema)

    summaries = train_df.select("upload_id", "values").mapInArrow(
        _summarise, _SUMMARY_SCHEMA
    )
    target_positions = headers.select("upload_id", "target_at")
    joined = spread(summaries, ["upload_id"]).join(target_positions, "upload_id")
    return (
        joined.groupBy("upload_id")
        .applyInArrow(fit_upload, FIT_COLUMNS)
        .join(headers, "upload_id")
    )


def predict(lines: DataFrame, models: DataFrame) -> DataFrame:
    """Score each line that has a model, replacing ``values`` with ``actual`` and ``prediction``."""
    pos = col("target_at")
    features = concat(
        F.slice("values", 1, pos - 1), F.slice("values", pos + 1, size("values"))
    )
    centred = zip_with(features, "centres", lambda value, mean: value - mean)
    terms = zip_with(centred, "weights", lambda value, weight: value * weight)
    return skew_aware_join(lines, models, ["upload_id"]).select(
        *lines.drop("values").columns,
        element_at("values", pos).alias("actual"),
        (col("target_mean") + array_sum(terms)).alias("prediction"),
    )


def active_set_weights(
    design: np.ndarray, target: np.ndarray, l1: float, l2: float
) -> np.ndarray:
    """Minimise ||target - design @ w||^2/2 + l1 * sum(|w|) + l2 * sum(w^2)/2.

    Coordinate descent converges slowly on large, correlated, unscaled features. This uses
    feature-sign search instead (Lee, Battle, Raina and Ng, 2007), solving exactly for each sign
    pattern.
    """
    norms = np.hypot.reduce(design, axis=0, initial=0.0)
    damping = (
        np.full(len(norms), np.sqrt(l2))
        if l2
        else np.where(norms, norms, 1) * _MIN_DAMPING
    )
    weights = np.zeros(len(norms))
    signs = np.zeros(len(norms), np.int8)
    visited = set()
    # Each iteration lowers the objective, so signs repeat only when just rounding error remains.
    while signs.tobytes() not in visited:
        visited.add(signs.tobytes())
        neg_gradient = design.T @ (target - design @ weights)
        gain = np.where(signs == 0, np.abs(neg_gradient) - l1, 0) / np.hypot(
            norms, damping
        )
        if not gain.max() > 0:
            break
        signs[gain.argmax()] = np.sign(neg_gradient[gain.argmax()])
        while len(active := np.flatnonzero(signs)):
            q, r = np.linalg.qr(
                np.vstack([design[:, active], np.diag(damping[active])])
            )
            shrinkage = np.linalg.solve(r.T, l1 * signs[active])
            w_old = weights[active]
            w_new = np.linalg.solve(r, target @ q[: len(target)] - shrinkage)
            sign_flips = np.flatnonzero(w_new * signs[active] < 0)
            if not len(sign_flips):
                weights[active] = w_new
                break
            step_sizes = w_old[sign_flips] / (w_old - w_new)[sign_flips]
            weights[active] = w_old + step_sizes.min() * (w_new - w_old)
            drop_idx = active[sign_flips[step_sizes.argmin()]]
            weights[drop_idx] = signs[drop_idx] = 0
    return weights


def _centre_rows(rows: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the count-weighted column means and the centred rows scaled by ``sqrt(counts)``."""
    # Subtract the first row so that constant columns are exactly zero.
    shifted = rows - rows[0]
    offset = (counts / counts.sum()) @ shifted
    return rows[0] + offset, (shifted - offset) * np.sqrt(counts)[:, None]


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        batch = batch.sort_by("upload_id")
        upload_ids, starts = np.unique(batch["upload_id"].to_numpy(), return_index=True)
        bounds = np.append(starts, len(batch))
        means = []
        factors = []
        for start, end in pairwise(bounds):
            rows = (
                batch["values"][start:end].flatten().to_numpy().reshape(end - start, -1)
            )
            group_means, deviations = _centre_rows(rows, np.ones(len(rows)))
            means.append(group_means)
            factors.append(np.linalg.qr(deviations, "r").ravel())
        yield pa.record_batch(
            {
                "upload_id": upload_ids,
                "n_rows": np.diff(bounds),
                "means": means,
                "factor": factors,
            }
        )
