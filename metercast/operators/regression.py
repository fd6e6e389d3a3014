"""Train/test splitting, feature scaling and elastic-net regression on feature tables.

Spark computes the covariance matrix in two passes over the table. Models for any number of
regularisation settings are then fitted from that matrix, whose size depends on the number of
features rather than the number of rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    lit,
    pmod,
    posexplode,
    stddev_pop,
    try_divide,
    when,
    xxhash64,
)

from metercast.functions import errors
from metercast.functions.numbers import finite, is_finite, total
from metercast.sources.literals import literal_frame

TERMS_SCHEMA = "term string, weight double, centre double, spread double"
INTERCEPT = "intercept"

_SPLIT_RESOLUTION = 1_000_000
_TOLERANCE = 1e-13
_MAX_SWEEPS = 100_000


def with_random_split(
    df: DataFrame, key: str, test_fraction: float = 0.25, seed: int = 0
) -> DataFrame:
    """Add a train/test ``split`` by hashing the key, independent of row order and partitioning."""
    hash_bucket = pmod(xxhash64(lit(seed), key), lit(_SPLIT_RESOLUTION))
    is_test = hash_bucket < test_fraction * _SPLIT_RESOLUTION
    return df.withColumn("split", when(is_test, "test").otherwise("train"))


def filter_finite_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the rows where all of the given columns are finite."""
    for column in columns:
        df = df.where(is_finite(col(column).cast("double")))
    return df


def fit_scalers(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute ``centres`` (means) and ``spreads`` (population standard deviations) per key.

    Non-finite values are ignored. A constant column uses its exact value as the centre and a
    spread of 1.
    """
    has_variance = {name: F.min(name) < F.max(name) for name in columns}
    means = [
        when(has_variance[name], avg(name)).otherwise(F.min(name)) for name in columns
    ]
    stddevs = [
        when(has_variance[name], stddev_pop(name)).otherwise(1.0) for name in columns
    ]
    return (
        df.select(
            *keys, *(finite(col(name).cast("double")).alias(name) for name in columns)
        )
        .groupBy(*keys)
        .agg(array(*means).alias("centres"), array(*stddevs).alias("spreads"))
    )


def with_scaled_features(
    df: DataFrame, scalers: DataFrame, columns: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Add a ``scaled`` array of the columns, standardised per key using :func:`fit_scalers`."""
    scaled = [
        try_divide(finite(name) - col("centres")[i], col("spreads")[i])
        for i, name in enumerate(columns)
    ]
    joined = df.join(scalers, list(keys), "left")
    return joined.select(*df.columns, array(*scaled).alias("scaled"))


@dataclass(frozen=True)
class Feature:
    """A feature column and its standardisation parameters."""

    name: str
    centre: float
    spread: float

    def scaled(self) -> Column:
        """Return the standardised column."""
        return (col(self.name) - self.centre) / self.spread


@dataclass(frozen=True)
class LinearModel:
    """A linear model with scaling parameters and ``weights`` for the standardised ``features``."""

    features: tuple[Feature, ...]
    weights: tuple[float, ...]
    intercept: float

    def predict(self) -> Column:
        """Build the prediction expression from unscaled feature columns."""
        terms = zip(self.features, self.weights, strict=True)
        return total(
            [lit(self.intercept), *(f.scaled() * weight for f, weight in terms)]
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialise the model to a DataFrame with one row per feature and one for the intercept."""
        terms = zip(self.features, self.weights, strict=True)
        rows = [(f.name, weight, f.centre, f.spread) for f, weight in terms]
        return literal_frame(
            spark, [*rows, (INTERCEPT, self.intercept, None, None)], TERMS_SCHEMA
        )

    @classmethod
    def from_frame(cls, terms: DataFrame) -> "LinearModel":
        """Load a model from the output of :meth:`to_frame`."""
        rows = {row.term: row for row in terms.collect()}
        intercept = rows.pop(INTERCEPT).weight
        features = tuple(
            Feature(row.term, row.centre, row.spread) for row in rows.values()
        )
        return cls(features, tuple(row.weight for row in rows.values()), intercept)


def elastic_net_penalties(alpha: float, l1_ratio: float) -> tuple[float, float]:
    """Return the L1 and L2 penalty coefficients, which multiply sum(|w|) and sum(w^2)/2."""
    if alpha < 0 or not 0 <= l1_ratio <= 1:
        raise ValueError("alpha must not be negative, and l1_ratio must lie in [0, 1]")
    return float(alpha * l1_ratio), float(alpha * (1 - l1_ratio))


@dataclass(frozen=True)
class Moments:
    """Sufficient statistics for fitting a linear model.

    ``covariance`` covers the standardised features, followed by the unscaled target.
    """

    n_rows: int
    features: tuple[Feature, ...]
    target_mean: float
    covariance: np.ndarray

    def elastic_net(self, alpha: float, l1_ratio: float) -> LinearModel:
        """Minimise MSE/2 + alpha * l1_ratio * sum(|w|) + alpha * (1 - l1_ratio) * sum(w^2)/2.

        Uses coordinate descent with covariance updates (Friedman, Hastie and Tibshirani, 2010).
        """
        l1, l2 = elastic_net_penalties(alpha, l1_ratio)
        gram = self.covariance[:-1, :-1]
        target_cov = self.covariance[:-1, -1]
        weights = np.zeros(len(self.features))
        for _ in range(_MAX_SWEEPS):
            prev_weights = weights.copy()
            for j, row in enumerate(gram):
                rho = target_cov[j] - row @ weights + row[j] * weights[j]
                weights[j] = (
                    (rho - np.copysign(l1, rho)) / (row[j] + l2) if abs(rho) > l1 else 0
                )
            if np.allclose(weights, prev_weights, rtol=_TOLERANCE, atol=_TOLERANCE):
                return LinearModel(
                    self.features, tuple(weights.tolist()), self.target_mean
                )
        raise ArithmeticError("the elastic net did not converge; use a larger alpha")


def moments(
    train_df: DataFrame, features: Sequence[str], target: str
) -> Moments | None:
    """Compute sufficient statistics from complete training rows, or None if there are no rows."""
    means, stddevs = fit_scalers(train_df, [*features, target]).first()
    if means[-1] is None:
        return None
    scaled_features = tuple(map(Feature, features, means, stddevs))
    centred = [
        *(feature.scaled() for feature in scaled_features),
        col(target) - means[-1],
    ]
    index_pairs = list(combinations_with_replacement(range(len(centred)), 2))
    n_rows, *product_sums = (
        train_df.select(*(column.alias(f"z{i}") for i, column in enumerate(centred)))
        .selectExpr("count(*)", *(f"sum(z{i} * z{j})" for i, j in index_pairs))
        .first()
    )
    covariance = np.zeros((len(centred), len(centred)))
    for (i, j), product_sum in zip(index_pairs, product_sums, strict=True):
        covariance[i, j] = covariance[j, i] = product_sum / n_rows
    return Moments(n_rows, scaled_features, means[-1], covariance)


def predict_per_model(
    df: DataFrame, models: Sequence[LinearModel], target: str
) -> DataFrame:
    """Return the target and ``prediction`` per row and ``model_no``. Models must share a scaler."""
    features = models[0].features
    coefficients = array(*(lit([model.intercept, *model.weights]) for model in models))
    weights = col("weights")
    terms = [
        weights[0],
        *(weights[i + 1] * col(f.name) for i, f in enumerate(features)),
    ]
    return (
        df.select(
            target, *(feature.scaled().alias(feature.name) for feature in features)
        )
        .select("*", posexplode(coefficients).alias("model_no", "weights"))
        .select("model_no", target, total(terms).alias("prediction"))
    )


def evaluate(
    predictions: DataFrame, target: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_test``, ``rmse``, ``mae`` and ``r2`` for the ``prediction`` column, per key."""
    metric_inputs = col(target).cast("double"), col("prediction")
    return predictions.groupBy(*keys).agg(
        errors.pair_count(*metric_inputs).alias("n_test"),
        errors.rmse(*metric_inputs).alias("rmse"),
        errors.mae(*metric_inputs).alias("mae"),
        errors.r2(*metric_inputs).alias("r2"),
    )
