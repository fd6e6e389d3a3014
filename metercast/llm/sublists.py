"""The second level of the nearest-neighbour index: large lists are clustered into sublists.

Sublist centroids are fitted on the executors and stored in the *directory*, a table with one row
per list. A query is joined to the directory rows of its nearest lists, then routed only to their
nearest sublists. This keeps the rows scanned per query roughly constant as the table grows.

All indexed and query vectors here are residuals relative to their list's centroid.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from metercast.llm.centroids import k_means, to_embedding_matrix, nearest_centroids
from metercast.llm.dimension_scan import squared_distances
from metercast.llm.tables import broadcast_if_small, checkpoint_and_cleanup

# The key columns of a vector block, and the schema of a query batch.
BLOCK_KEY = ["list", "sublist", "piece"]
QUERY_BATCH_SCHEMA = "query_ids array<long>, radii array<double>, queries binary"

_SAMPLE_ROWS_PER_CENTROID = 32
_ROWS_PER_CHUNK = 16_384


class _DirectoryEntry(NamedTuple):
    """The non-empty sublists of one list."""

    numbers: np.ndarray
    sizes: np.ndarray
    n_pieces: np.ndarray
    centroids: np.ndarray


def partition_lists(
    vectors: DataFrame,
    list_sizes: np.ndarray,
    n_sublists: np.ndarray,
    dim: int,
    block_rows: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the rows (``vec_id``, ``embedding``, ``list``) with ``BLOCK_KEY``, and the directory.

    List ``i`` gets up to ``n_sublists[i]`` centroids, fitted on 32 to 64 sampled rows each. Sublists
    over ``block_rows`` rows, e.g. due to duplicates, are hash-partitioned into several blocks.
    """

    def fit_centroids(key: tuple, sample: pa.Table) -> pa.Table:
        points = to_embedding_matrix(sample.sort_by("draw"), dim).astype(float)
        centroids = k_means(points, n_sublists[key[0].as_py()])
        return pa.table({"list": [key[0]], "centroids": [centroids.tobytes()]})

    def assign_sublists(chunk: pa.Table, list_centroids: pa.Table) -> pa.Table:
        centroids = _decode_centroids(
            b"".join(list_centroids["centroids"].to_pylist()), dim
        )
        nearest = nearest_centroids(
            to_embedding_matrix(chunk, dim).astype(float), centroids
        )
        return chunk.drop_columns("chunk").append_column("sublist", pa.array(nearest))

    needs_split = _lookup_by_list(n_sublists) > 1
    row_hash = xxhash64("vec_id", "embedding")
    sample_modulus = _lookup_by_list(
        np.maximum(list_sizes // (_SAMPLE_ROWS_PER_CENTROID * n_sublists), 1)
    )
    sample = vectors.where(
        needs_split & (pmod(row_hash, sample_modulus) == 0)
    ).withColumn("draw", row_hash)
    list_centroids = checkpoint_and_cleanup(
        sample.groupBy("list").applyInArrow(
            fit_centroids, "list long, centroids binary"
        )
    )

    n_chunks = _lookup_by_list(list_sizes // _ROWS_PER_CHUNK + 1)
    chunks = vectors.where(needs_split).withColumn("chunk", pmod(row_hash, n_chunks))
    chunk_centroids = list_centroids.withColumn(
        "chunk", explode(sequence(lit(0), n_chunks - 1))
    )
    rows = checkpoint_and_cleanup(
        chunks.groupBy("list", "chunk")
        .cogroup(chunk_centroids.groupBy("list", "chunk"))
        .applyInArrow(
            assign_sublists,
            "vec_id long, embedding array<float>, list long, sublist long",
        )
        .union(vectors.where(~needs_split).withColumn("sublist", lit(0)))
    )
    counts = rows.groupBy("list", "sublist").count()
    counts = checkpoint_and_cleanup(
        counts.withColumn("n_pieces", ceil(col("count") / block_rows))
    )
    sublist_stats = sort_array(collect_list(struct("sublist", "count", "n_pieces")))
    directory = (
        counts.groupBy("list")
        .agg(sublist_stats.alias("sublists"))
        .join(list_centroids, "list", "left")
    )
    with_counts = rows.join(broadcast_if_small(counts), ["list", "sublist"])
    return (
        with_counts.withColumn("piece", pmod(row_hash, "n_pieces")).select(
            *BLOCK_KEY, "vec_id", "embedding"
        ),
        broadcast_if_small(directory, size("sublists") * dim),
    )


def compute_probe_ranks(
    directory: DataFrame,
    queries: np.ndarray,
    list_ids: np.ndarray,
    sublist_ids: np.ndarray,
) -> np.ndarray:
    """Count the probes needed to reach each query's target sublist.

    Intended for a small set of queries. Lists with a single sublist are skipped.
    """

    def count_probes(batches):
        for row, entry in _iter_directory_entries(batches, queries.shape[1]):
            in_list = list_ids == row["list"].as_py()
            sq_distances = squared_distances(queries[in_list], entry.centroids)
            target_indices = np.searchsorted(entry.numbers, sublist_ids[in_list])[
                :, None
            ]
            probe_mask = sq_distances <= np.take_along_axis(
                sq_distances, target_indices, axis=1
            )
            yield pa.record_batch({"place": probe_mask.sum(axis=1)})

    split_lists = directory.where(size("sublists") > 1)
    return (
        split_lists.mapInArrow(count_probes, "place long").toArrow()["place"].to_numpy()
    )


def route_queries(
    query_batches: DataFrame,
    directory: DataFrame,
    dim: int,
    n_probes: int,
    min_rows: int,
) -> DataFrame:
    """Split query batches keyed by ``list`` into batches for each ``BLOCK_KEY`` they probe.

    A query probes its ``n_probes`` nearest sublists, and more if needed to cover ``min_rows`` rows.
    """

    def route_batches(batches):
        for row, entry in _iter_directory_entries(batches, dim):
            ids, radii = (
                row[name].values.to_numpy() for name in ("query_ids", "radii")
            )
            queries = np.frombuffer(row["queries"].as_buffer(), np.float32).reshape(
                -1, dim
            )
            order = squared_distances(queries.astype(float), entry.centroids).argsort(
                axis=1
            )
            rows_before = entry.sizes[order].cumsum(axis=1) - entry.sizes[order]
            sorted_probe_mask = (rows_before < min_rows) | (
                np.arange(order.shape[1]) < n_probes
            )
            probe_mask = np.take_along_axis(
                sorted_probe_mask, order.argsort(axis=1), axis=1
            )
            for sublist_id, n_pieces, query_mask in zip(
                entry.numbers, entry.n_pieces, probe_mask.T
            ):
                if query_mask.any():
                    yield pa.record_batch(
                        {
                            "list": [row["list"]],
                            "sublist": [sublist_id],
                            "n_pieces": [n_pieces],
                            "query_ids": [ids[query_mask]],
                            "radii": [radii[query_mask]],
                            "queries": [queries[query_mask].tobytes()],
                        }
                    )

    ddl = f"list long, sublist long, n_pieces long, {QUERY_BATCH_SCHEMA}"
    routed = query_batches.join(directory, "list").mapInArrow(route_batches, ddl)
    return routed.withColumn("piece", expr("explode(sequence(0, n_pieces - 1))")).drop(
        "n_pieces"
    )


def _lookup_by_list(values: np.ndarray) -> Column:
    return expr(f"array({', '.join(f'{value}L' for value in values)})")[col("list")]


def _decode_centroids(encoded: bytes | None, dim: int) -> np.ndarray:
    """Deserialise a list's centroids. A list without any is one sublist centred on the origin."""
    return np.frombuffer(encoded).reshape(-1, dim) if encoded else np.zeros((1, dim))


def _iter_directory_entries(
    batches: Iterator[pa.RecordBatch], dim: int
) -> Iterator[tuple[dict, _DirectoryEntry]]:
    for batch in batches:
        for values in zip(*batch.columns):
            row = dict(zip(batch.column_names, values))
            sublist_ids, sizes, n_pieces = (
                field.to_numpy() for field in row["sublists"].values.flatten()
            )
            centroids = _decode_centroids(row["centroids"].as_py(), dim)
            yield row, _DirectoryEntry(
                sublist_ids, sizes, n_pieces, centroids[sublist_ids]
            )
