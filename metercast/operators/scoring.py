"""Scoring the feature vectors in JSON requests with the models that runs have saved."""

import sys
import uuid
from collections import OrderedDict
from collections.abc import Callable, Hashable, Iterator, Mapping
from itertools import starmap
from types import ModuleType
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    coalesce,
    col,
    forall,
    lit,
    posexplode_outer,
    size,
    transform,
    when,
)

from metercast.functions import payloads
from metercast.functions.numbers import array_sum, finite
from metercast.operators.arrow_output import arrow_schema, to_table

_MODEL_CACHE = "metercast_worker_models"


def with_artifacts(requests: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per request with its run's ``artifact``, null if there is none.

    A few runs get most of the calls. Nothing after this join needs its partitioning, so adaptive
    execution is free to split those runs over many tasks.
    """
    artifacts = runs.select("run_id", "artifact").where(col("artifact").isNotNull())
    return requests.dropDuplicates(["request_id"]).join(artifacts, "run_id", "left")


def is_classifier() -> Column:
    """Whether the artifact has a row of weights for each of several classes."""
    return coalesce(array_size("artifact.weights") > 1, lit(False))


def _with_vectors(requests: DataFrame) -> DataFrame:
    """Add ``vectors``: null for a request that can't be scored, or in place of a bad instance."""

    def checked(vector):
        fits = size(vector) == size("artifact.means")
        return when(
            fits & forall(vector, lambda value: finite(value).isNotNull()), vector
        )

    vectors = transform(payloads.instances("payload"), checked)
    return requests.withColumn("vectors", when(col("artifact").isNotNull(), vectors))


def _explode_instances(requests: DataFrame, results: Column) -> DataFrame:
    """One row per element of ``results``, or one with ``pos`` 0 for a request that has none."""
    status = (
        when(~col("has_model"), "no_model")
        .when(col("index").isNull(), "bad_payload")
        .when(col("result").isNull(), "bad_instance")
        .otherwise("ok")
    )
    return (
        requests.withColumns(
            {"has_model": col("artifact").isNotNull(), "results": results}
        )
        .select("*", posexplode_outer("results").alias("index", "result"))
        .select(
            "request_id",
            coalesce(col("index") + 1, lit(0)).alias("pos"),
            "run_id",
            status.alias("status"),
            "result",
        )
    )


def score_linear(requests: DataFrame) -> DataFrame:
    """Apply each request's saved scaler and regression weights, without leaving the JVM."""
    model = col("artifact")

    def predict(vector):
        terms = transform(
            vector,
            lambda x, i: model.weights[0][i] * (x - model.means[i]) / model.scales[i],
        )
        return model.intercepts[0] + array_sum(terms)

    scored = _explode_instances(_with_vectors(requests), transform("vectors", predict))
    return scored.withColumnRenamed("result", "prediction")


def _get_worker_model_cache() -> OrderedDict:
    """The models that this Python process holds, the least recently used first.

    Every task brings its own copy of this module's globals, so they live in a module of their own.
    """
    home = sys.modules.setdefault(_MODEL_CACHE, ModuleType(_MODEL_CACHE))
    return vars(home).setdefault("models", OrderedDict())


def _get_or_load_model(
    key: Hashable, load: Callable[[dict], Any], artifact: pa.Scalar, capacity: int
) -> Any:
    models = _get_worker_model_cache()
    if key not in models:
        while models and len(models) >= capacity:
            models.popitem(last=False)
        models[key] = load(artifact.as_py())
    models.move_to_end(key)
    return models[key]


def score_with_model(
    requests: DataFrame,
    load: Callable[[dict], Any],
    predict: Callable[[Any, np.ndarray], Mapping[str, np.ndarray]],
    result_schema: str,
    max_models: int = 64,
) -> DataFrame:
    """Apply a model of the caller's to the instances of each request.

    Args:
        requests: As from :func:`with_artifacts`.
        load: Makes a model from an artifact. A worker calls it once per run, and keeps the model.
        predict: Maps a model and a matrix with one instance per row to named result columns.
        result_schema: Those columns, as DDL.
        max_models: How many models a worker keeps. The one that was used longest ago goes first.
    """
    # Another call may load the same run differently.
    schema = arrow_schema(result_schema)
    call = uuid.uuid4()

    def score(run_ids: pa.Array, artifacts: pa.Array, batch: pa.Array) -> pa.Array:
        vectors = batch.flatten()
        owner = pc.list_parent_indices(batch).to_numpy()
        good = np.flatnonzero(vectors.is_valid())
        tables = [schema.empty_table()]
        scored = [good[:0]]
        for _, members in pd.Series(good).groupby(
            np.asarray(run_ids.take(owner[good]))
        ):
            rows = members.to_numpy()
            matrix = vectors.take(rows).flatten().to_numpy().reshape(len(rows), -1)
            request = owner[rows[0]]
            model = _get_or_load_model(
                (call, run_ids[request].as_py()), load, artifacts[request], max_models
            )
            tables.append(to_table(schema, len(rows), predict(model, matrix)))
            scored.append(rows)
        places = pc.index_in(np.arange(len(vectors)), pa.array(np.concatenate(scored)))
        results = (
            pa.concat_tables(tables).to_struct_array().take(places).combine_chunks()
        )
        return pa.ListArray.from_arrays(batch.offsets, results)

    @arrow_udf(f"array<struct<{result_schema}>>")
    def score_all(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        return starmap(score, batches)

    scored = _explode_instances(
        _with_vectors(requests), score_all("run_id", "artifact", "vectors")
    )
    return scored.select("request_id", "pos", "run_id", "status", "result.*")


CLASSIFIER_RESULT_SCHEMA = "predicted_class int, score double"


def load_classifier(artifact: dict) -> dict[str, np.ndarray]:
    """A saved scaler and linear classifier, for :func:`score_with`."""
    return {name: np.array(values) for name, values in artifact.items()}


def classify(
    model: dict[str, np.ndarray], instances: np.ndarray
) -> dict[str, np.ndarray]:
    """The class with the highest score, the lowest on ties, for :func:`score_with`."""
    scaled = (instances - model["means"]) / model["scales"]
    # A matrix product may sum in an order that depends on the batch's size; this doesn't.
    scores = (scaled[:, None, :] * model["weights"]).sum(axis=2) + model["intercepts"]
    return {"predicted_class": scores.argmax(axis=1), "score": scores.max(axis=1)}
