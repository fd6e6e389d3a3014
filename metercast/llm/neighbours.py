"""Approximate nearest neighbour search using inverted lists (IVF) and adaptive dimension sampling.

Vectors are randomly rotated, so their leading dimensions are an unbiased sample of any distance.
Within a probed list, distances are accumulated one column block at a time, and after each block a
hypothesis test prunes candidates that are very unlikely to reach the top k (Gao and Long, 2023).
The remaining candidates are reranked by exact Euclidean distance on the original vectors.

The input columns are ``vec_id`` and ``embedding``. A row is excluded if its id is null, or if its
vector is null, all zeros, not of the most common length, or contains a null or non-finite value.
Other columns are ignored, and empty input produces an empty result.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    exists,
    forall,
    lit,
    pmod,
    size,
    sqrt,
    xxhash64,
    zip_with,
)

from metercast.llm import sublists
from metercast.llm.centroids import (
    ROWS_PER_MATMUL,
    k_means,
    to_embedding_matrix,
    nearest_centroids,
)
from metercast.llm.dimension_scan import BLOCK_WIDTH, scan_block, squared_distances
from metercast.llm.sublists import BLOCK_KEY, QUERY_BATCH_SCHEMA
from metercast.llm.tables import checkpoint_and_cleanup
from metercast.operators.ordering import head
from metercast.session import spread

# Centred and scaled values are clipped to this magnitude so they fit in single precision.
_MAX_DISTANCE = 1e30
_ASSIGNMENT_SCHEMA = "vec_id long, embedding array<float>, list long"
_BLOCK_SCHEMA = (
    "list long, sublist long, piece long, vec_ids array<long>, columns binary"
)
_CANDIDATE_SCHEMA = "query_id long, vec_id long, squared double"


@dataclass(frozen=True)
class Rotation:
    """Centres, scales and rotates vectors, padding them to a multiple of ``BLOCK_WIDTH``.

    The transform runs in double precision and preserves the ordering of distances.
    """

    centre: np.ndarray
    unit: float
    matrix: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray) -> "Rotation":
        """Fit the centre and scale using medians, which are robust to outliers."""
        dimensions = points.shape[1]
        width = -(-dimensions // BLOCK_WIDTH) * BLOCK_WIDTH
        matrix = np.linalg.qr(np.random.default_rng(0).normal(size=(width, width)))[0][
            :dimensions
        ]
        centre = np.median(points, axis=0) if len(points) else np.zeros(dimensions)
        deviations = np.abs(points - centre).max(axis=1)
        return cls(
            centre,
            np.median(deviations[deviations > 0]) if deviations.any() else 1.0,
            matrix,
        )

    def __call__(self, rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        scaled = (to_embedding_matrix(rows, len(self.centre)) - self.centre) / self.unit
        return scaled.clip(-_MAX_DISTANCE, _MAX_DISTANCE) @ self.matrix


@dataclass(frozen=True)
class Index:
    """A two-level inverted file (IVF) index.

    ``blocks`` has one row per block of a sublist, and ``directory`` maps lists to their sublists.
    Blocks store each vector's residual from its list's centroid, so single precision is sufficient
    regardless of the values' magnitude. ``sample`` is a small sample of the indexed rows.
    """

    vectors: DataFrame
    blocks: DataFrame
    directory: DataFrame
    rotation: Rotation
    centroids: np.ndarray
    list_sizes: np.ndarray
    sample: pa.Table


class ProbeCounts(NamedTuple):
    """The number of nearest lists, and of sublists per list, to probe for each query."""

    lists: int
    sublists: int


def filter_valid_vectors(
    vectors: DataFrame, dimensions: int | None = None
) -> DataFrame:
    """Return the valid rows, with embeddings cast to double precision."""
    df = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    non_zero = exists("embedding", lambda value: value != 0)
    df = df.where(col("vec_id").isNotNull() & finite & non_zero)
    return df if dimensions is None else df.where(size("embedding") == dimensions)


def build_index(
    vectors: DataFrame,
    sample_rows: int = 32_768,
    max_lists: int = 1024,
    block_rows: int = 4096,
    sublist_rows: int = 1024,
    max_sublists: int = 1024,
) -> Index:
    """Index all valid rows, fitting the list centroids on at most ``sample_rows`` of them.

    The number of lists is about the square root of the row count, capped at ``max_lists``. Each is
    partitioned into up to ``max_sublists`` sublists of about ``sublist_rows`` rows; the defaults
    support a billion rows. Sublists of any size are scanned in blocks of about ``block_rows``.
    """
    length_counts = (
        filter_valid_vectors(vectors).groupBy(size("embedding").alias("length")).count()
    )
    dimensions, n_rows = length_counts.orderBy(desc("count"), "length").first() or (
        1,
        0,
    )
    valid_vectors = filter_valid_vectors(vectors, dimensions)
    sample_key = xxhash64("vec_id", "embedding")
    downsampled = valid_vectors.where(
        pmod(sample_key, max(n_rows // sample_rows, 1)) == 0
    )
    sample = downsampled.orderBy(sample_key).limit(sample_rows).toArrow()

    rotation = Rotation.fit(to_embedding_matrix(sample, dimensions))
    width = rotation.matrix.shape[1]
    centroids = k_means(rotation(sample), min(int(n_rows**0.5), max_lists))

    def assign_lists(batches):
        for batch in _split_batches(batches):
            rotated = rotation(batch)
            list_ids = nearest_centroids(rotated, centroids)
            offsets = np.arange(len(batch) + 1) * width
            residuals = (rotated - centroids[list_ids]).astype(np.float32)
            residual_array = pa.ListArray.from_arrays(offsets, residuals.ravel())
            yield pa.record_batch(
                {
                    "vec_id": batch["vec_id"],
                    "embedding": residual_array,
                    "list": list_ids,
                }
            )

    def encode_block(key: tuple, table: pa.Table) -> pa.Table:
        columns = (
            to_embedding_matrix(table, width)
            .reshape(len(table), -1, BLOCK_WIDTH)
            .swapaxes(0, 1)
        )
        payload = {
            "vec_ids": [table["vec_id"].to_numpy()],
            "columns": [columns.tobytes()],
        }
        return pa.table(
            {name: [value] for name, value in zip(BLOCK_KEY, key)} | payload
        )

    assigned = checkpoint_and_cleanup(
        valid_vectors.mapInArrow(assign_lists, _ASSIGNMENT_SCHEMA).distinct()
    )
    counts = dict(assigned.groupBy("list").count().collect())
    sizes = np.array([counts.get(list_id, 0) for list_id in range(len(centroids))])
    n_sublists = (-(-sizes // sublist_rows)).clip(1, max_sublists)
    partitioned, directory = sublists.partition_lists(
        assigned, sizes, n_sublists, width, block_rows
    )
    blocks = checkpoint_and_cleanup(
        partitioned.groupBy(*BLOCK_KEY).applyInArrow(encode_block, _BLOCK_SCHEMA)
    )
    return Index(
        valid_vectors, blocks, directory, rotation, centroids, sizes, sample[-256:]
    )


def search(
    index: Index,
    queries: DataFrame,
    k: int = 10,
    coverage: float = 0.98,
    significance: float = 0.002,
    first_rows: int = 1024,
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The score is the exact distance, with ties broken by the smaller id. Rows with the query's own
    id are excluded. Duplicate ids count once, at their minimum distance.

    The nearest lists, totalling at least ``first_rows`` rows, are scanned first. The k-th distance
    from that pass is the pruning radius for the remaining lists. Enough lists, and likewise
    sublists, are probed to contain a fraction ``coverage`` of the sampled rows' true neighbours.
    """
    queries = filter_valid_vectors(queries, len(index.rotation.centre)).distinct()
    probes = estimate_probes(index, k, coverage)
    # Rounding to single precision can swap near ties, so keep extra candidates for exact reranking.
    n_candidates = k + 4
    first_rows = max(first_rows, n_candidates + 1)

    def find_candidates(query_df: DataFrame, is_first_pass: bool) -> DataFrame:
        query_batches = _build_query_batches(
            index, query_df, probes, first_rows, is_first_pass
        )
        candidates = _scan_blocks(index, query_batches, n_candidates, significance)
        return head(
            candidates, ["query_id"], ["squared", "vec_id"], n_candidates, "rank"
        )

    first_pass = checkpoint_and_cleanup(
        find_candidates(queries.withColumn("radius", lit(None).cast("double")), True)
    )
    radii = first_pass.where(col("rank") == k).selectExpr(
        "query_id AS vec_id", "squared AS radius"
    )
    second_pass = find_candidates(queries.join(radii, "vec_id", "left"), False)

    squared_diffs = zip_with("query", "embedding", lambda a, b: (a - b) * (a - b))
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    scored = (
        first_pass.union(second_pass)
        .join(queries.toDF("query_id", "query"), "query_id")
        .join(index.vectors, "vec_id")
        .groupBy("query_id", "vec_id")
        .agg(F.min(distance).alias("score"))
    )
    ranked = head(scored, ["query_id"], ["score", "vec_id"], k, "rank")
    return ranked.select("query_id", "rank", "vec_id", "score")


def estimate_probes(index: Index, k: int, coverage: float) -> ProbeCounts:
    """Estimate the probe counts that reach a fraction ``coverage`` of the sample's true neighbours."""

    def rank_quantile(ranks: np.ndarray) -> int:
        return int(np.quantile(ranks, coverage, method="higher")) if len(ranks) else 1

    ground_truth = _true_neighbours(index, k)
    query_idx, list_ids, sublist_ids = (
        ground_truth[name].to_numpy() for name in ("row", "list", "sublist")
    )
    rotated = index.rotation(index.sample)
    list_ranks = (
        squared_distances(rotated, index.centroids).argsort(axis=1).argsort(axis=1) + 1
    )
    residuals = rotated[query_idx] - index.centroids[list_ids]
    sublist_ranks = sublists.compute_probe_ranks(
        index.directory, residuals, list_ids, sublist_ids
    )
    return ProbeCounts(
        rank_quantile(list_ranks[query_idx, list_ids]), rank_quantile(sublist_ranks)
    )


def measure_recall(index: Index, k: int = 10, **options) -> float:
    """Return the recall@k of :func:`search` on the sampled rows, against brute-force results."""
    ground_truth = _true_neighbours(index, k)
    if not len(ground_truth):
        return 1.0
    results = search(
        index, index.blocks.sparkSession.createDataFrame(index.sample), k, **options
    )
    ground_truth = ground_truth.append_column(
        "query_id", index.sample["vec_id"].take(ground_truth["row"])
    )
    hits = ground_truth.join(
        results.toArrow(), ["query_id", "vec_id"], join_type="left semi"
    )
    return len(hits) / len(ground_truth)


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        starts = range(0, len(batch), ROWS_PER_MATMUL)
        yield from (batch.slice(start, ROWS_PER_MATMUL) for start in starts)


def _decode_block(batch: pa.RecordBatch, row: int) -> tuple[np.ndarray, np.ndarray]:
    ids = batch["vec_ids"][row].values.to_numpy()
    columns = np.frombuffer(batch["columns"][row].as_buffer(), np.float32)
    return ids, columns.reshape(-1, len(ids), BLOCK_WIDTH).astype(float)


def _true_neighbours(index: Index, k: int) -> pa.Table:
    """Find each sampled ``row``'s top ``k`` neighbours by brute force, with their list and sublist."""
    query_ids = index.sample["vec_id"].to_numpy()
    rotated = index.rotation(index.sample)
    centroids = index.centroids

    def scan_brute_force(batches):
        for batch in batches:
            for block_idx, list_id in enumerate(batch["list"].to_pylist()):
                ids, columns = _decode_block(batch, block_idx)
                id_order = np.argsort(ids)
                sq_distances = squared_distances(
                    rotated - centroids[list_id], np.hstack(columns)[id_order]
                )
                nearest = sq_distances.argsort(axis=1, kind="stable")[:, : k + 1]
                query_idx, rank = np.nonzero(
                    ids[id_order[nearest]] != query_ids[:, None]
                )
                yield pa.record_batch(
                    {
                        "row": query_idx,
                        "vec_id": ids[id_order[nearest[query_idx, rank]]],
                        "squared": sq_distances[query_idx, nearest[query_idx, rank]],
                        "list": np.full(len(query_idx), list_id),
                        "sublist": np.full(
                            len(query_idx), batch["sublist"][block_idx].as_py()
                        ),
                    }
                )

    schema = "row long, vec_id long, squared double, list long, sublist long"
    candidates = index.blocks.mapInArrow(scan_brute_force, schema)
    return head(candidates, ["row"], ["squared", "vec_id"], k, "rank").toArrow()


def _build_query_batches(
    index: Index,
    queries: DataFrame,
    probes: ProbeCounts,
    first_rows: int,
    is_first_pass: bool,
) -> DataFrame:
    """Batch queries by block, for their nearest lists (first pass) or the remaining probed lists."""
    rotation = index.rotation
    centroids = index.centroids
    sizes = index.list_sizes

    def route_to_lists(batches):
        for batch in _split_batches(batches):
            rotated = rotation(batch)
            ranked_lists = squared_distances(rotated, centroids).argsort(axis=1)
            in_first_pass = (
                sizes[ranked_lists].cumsum(axis=1) - sizes[ranked_lists] < first_rows
            )
            query_idx, rank = np.nonzero(
                in_first_pass if is_first_pass else ~in_first_pass[:, : probes.lists]
            )
            routes = pa.table({"to": ranked_lists[query_idx, rank], "query": query_idx})
            routes = routes.group_by("to", use_threads=False).aggregate(
                [("query", "list")]
            )
            ids, radii = (
                batch["vec_id"].to_numpy(),
                batch["radius"].fill_null(np.inf).to_numpy(),
            )
            for chunk in filter(len, routes.to_batches(64)):
                query_groups = chunk["query_list"].to_numpy(zero_copy_only=False)
                list_centroids = centroids[chunk["to"].to_numpy()]
                residuals = (
                    rotated[indices] - centroid
                    for indices, centroid in zip(query_groups, list_centroids)
                )
                yield pa.record_batch(
                    {
                        "list": chunk["to"],
                        "query_ids": [ids[indices] for indices in query_groups],
                        "radii": [radii[indices] for indices in query_groups],
                        "queries": [
                            residual.astype(np.float32).tobytes()
                            for residual in residuals
                        ],
                    }
                )

    by_list = queries.mapInArrow(route_to_lists, f"list long, {QUERY_BATCH_SCHEMA}")
    min_rows = first_rows if is_first_pass else 0
    return sublists.route_queries(
        by_list, index.directory, centroids.shape[1], probes.sublists, min_rows
    )


def _scan_blocks(
    index: Index, query_batches: DataFrame, k: int, significance: float
) -> DataFrame:
    def scan(batches):
        for batch in batches:
            for row in range(len(batch)):
                ids, columns = _decode_block(batch, row)
                query_ids = batch["query_ids"][row].values.to_numpy()
                radii = batch["radii"][row].values.to_numpy()
                queries = np.frombuffer(batch["queries"][row].as_buffer(), np.float32)
                queries = (
                    queries.reshape(len(radii), -1, BLOCK_WIDTH)
                    .swapaxes(0, 1)
                    .astype(float)
                )
                for candidates in scan_block(
                    query_ids, queries, radii, ids, columns, k, significance
                ):
                    yield pa.record_batch(
                        list(candidates), ["query_id", "vec_id", "squared"]
                    )

    return (
        spread(query_batches, BLOCK_KEY)
        .join(index.blocks, BLOCK_KEY)
        .mapInArrow(scan, _CANDIDATE_SCHEMA)
    )
