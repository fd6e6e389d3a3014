"""K-means on bounded samples of vectors, used for both levels of the nearest-neighbour index."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from metercast.llm.arrays import run_starts
from metercast.llm.dimension_scan import squared_distances

ROWS_PER_MATMUL = 1024


def to_embedding_matrix(rows: pa.Table | pa.RecordBatch, dimensions: int) -> np.ndarray:
    """Convert the ``embedding`` column to a matrix. Each vector must have length ``dimensions``."""
    return pc.list_flatten(rows["embedding"]).to_numpy().reshape(len(rows), dimensions)


def nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centroid, working in chunks to bound memory."""
    chunks = np.array_split(points, len(points) // ROWS_PER_MATMUL + 1)
    return np.concatenate(
        [squared_distances(chunk, centroids).argmin(axis=1) for chunk in chunks]
    )


def k_means(points: np.ndarray, n_centroids: int, n_iterations: int = 8) -> np.ndarray:
    """Run Lloyd's algorithm, seeded with the first points. Empty clusters are dropped."""
    if not len(points):
        return np.zeros((1, points.shape[1]))
    centroids = np.unique(points[:n_centroids], axis=0)
    for _ in range(n_iterations):
        labels = nearest_centroids(points, centroids)
        order = np.argsort(labels)
        cluster_starts = np.flatnonzero(run_starts(labels[order]))
        cluster_sizes = np.diff(cluster_starts, append=len(points))
        centroids = (
            np.add.reduceat(points[order], cluster_starts) / cluster_sizes[:, None]
        )
    return centroids
