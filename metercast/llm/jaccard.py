"""An exact Jaccard self-join on word shingles, using PartEnum signatures to generate candidates.

1. Documents with identical shingle sets are deduplicated, keeping the smallest id.
2. For each shared signature, the smallest document id is the pivot. A document drops its spare
   signatures, most frequent first, and joins the candidate group of each remaining pivot.
   Similar documents always share a group, and most documents without a match are in none.
3. Large groups are regrouped by how their members deviate from a common template.
4. Each group is compared in blocks of bounded size. Candidate pairs are never materialized as rows.

Shingles are compared by 52-bit hashes. Rows with a null id, or with null or empty text, match
nothing. Rows with the same id are treated as one document, which can match on any of its texts.
Other columns are ignored, and empty input produces an empty result.
"""

from collections.abc import Callable
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    struct,
    when,
    xxhash64,
)

from metercast.llm.arrays import (
    from_binary,
    owners,
    run_starts,
    slice_text_batches,
    to_binary,
)
from metercast.llm.components import connected_components
from metercast.llm.crowds import refine_candidate_groups
from metercast.llm.partenum import SimilarityConfig, shingle_sets, compute_signatures
from metercast.llm.tables import broadcast_if_small, checkpoint_and_cleanup
from metercast.operators.joins import skew_aware_join
from metercast.session import spread

# Target number of shingles per block. Each set counts as at least 1/1000 of a block.
BLOCK_SHINGLES = 1 << 19

# Skewed signatures are detected in a sample of this many documents, or one in every
# ``_MAX_SAMPLE_STRIDE`` if that is larger, so the skew threshold doesn't grow with the corpus.
_SKEW_SAMPLE = 2000
_MAX_SAMPLE_STRIDE = 1000
_MAX_COMMON_SIGNATURES = 100_000
# A group with more members than this is regrouped, together with its members' other groups.
_LARGE_GROUP_SIZE = 128
# Approximate number of members replicated to every block of a large group to connect the blocks.
_N_HUBS = 8
_COLUMNS_PER_MATMUL = 2048


def similarity_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``representative_id``.

    ``component_id`` is the smallest id in the row's connected component, and ``representative_id``
    is the smallest id with an identical shingle set. In large groups, members that are already
    connected aren't compared, so the cost of a cluster of near-duplicates is roughly linear.
    """
    representatives = group_identical_sets(docs, similarity)
    members, sets = _build_candidate_groups(
        docs, representatives, similarity, block_shingles
    )

    def find_tile_components(tiled_members: DataFrame) -> DataFrame:
        def assign_roots(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by([("hub", "descending"), ("doc_id", "ascending")])
            root = tile["doc_id"].take(
                _label_components(_adjacency_matrix(tile, similarity))
            )
            return tile.select(["pivot", "doc_id"]).append_column("root", root)

        return _apply_per_tile(
            tiled_members, sets, assign_roots, "pivot long, doc_id long, root long"
        )

    blocks = when(col("hub"), _block_indices("n_blocks")).otherwise(
        array(_block("n_blocks"))
    )
    intra_block_edges = checkpoint_and_cleanup(
        find_tile_components(members.withColumn("tile", explode(blocks)))
    )
    cross_block_edges = find_tile_components(
        _assign_tiles(_mark_cores(members.where("n_blocks > 1"), intra_block_edges))
    )
    edges = (
        intra_block_edges.union(cross_block_edges)
        .drop("pivot")
        .union(representatives.drop("n_shingles"))
    )
    components = connected_components(edges).withColumnRenamed("node", "doc_id")
    return representatives.join(components, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        coalesce("root", "doc_id").alias("component_id"),
        "representative_id",
    )


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return similar pairs ``left_id`` < ``right_id`` of :func:`group_identical_sets` representatives."""
    return _find_links(
        docs, group_identical_sets(docs, similarity), similarity, block_shingles
    )


def count_links(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``n_links``, its number of matches including duplicates."""
    representatives = group_identical_sets(docs, similarity)
    join_keys = ["representative_id"]
    group_sizes = representatives.groupBy(*join_keys).agg(count("*").alias("n"))
    symmetric_pairs = expr("stack(2, left_id, right_id, right_id, left_id)").alias(
        "own", *join_keys
    )
    edges = _find_links(docs, representatives, similarity, BLOCK_SHINGLES).select(
        symmetric_pairs
    )
    neighbour_sizes = skew_aware_join(edges, group_sizes, join_keys).select("own", "n")
    totals = (
        group_sizes.withColumn("n", col("n") - 1)
        .union(neighbour_sizes)
        .groupBy(*join_keys)
        .agg(F.sum("n"))
    )
    link_counts = skew_aware_join(
        representatives, totals.toDF(*join_keys, "n_links"), join_keys, "left"
    )
    return link_counts.select("doc_id", "n_links").fillna(0, "n_links")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one copy of the document with the smallest id in each component, with columns unchanged."""
    duplicate_ids = checkpoint_and_cleanup(
        similarity_classes(docs, similarity)
        .groupBy("doc_id", (col("doc_id") == col("component_id")).alias("stays"))
        .count()
        .where("NOT stays OR count > 1")
    )
    rows = docs.select("doc_id", "text", struct("*").alias("row"))
    unique_rows = rows.join(
        broadcast_if_small(duplicate_ids.select("doc_id")), "doc_id", "left_anti"
    )
    repeated_rows = rows.join(
        broadcast_if_small(duplicate_ids.where("stays").select("doc_id")),
        "doc_id",
        "left_semi",
    )
    return unique_rows.union(repeated_rows.dropDuplicates(["doc_id", "text"])).select(
        "row.*"
    )


def group_identical_sets(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``representative_id``.

    The representative is the smallest id with an identical shingle set.
    """

    def hash_sets(ids, shingles, sizes):
        digests = [
            blake2b(encoded.as_buffer(), digest_size=16)
            for encoded in to_binary(shingles, sizes)
        ]
        yield {
            "doc_id": ids,
            "n_shingles": sizes,
            "digest": [hasher.digest() for hasher in digests],
        }

    schema = "doc_id long, n_shingles long, digest binary"
    sets = checkpoint_and_cleanup(
        _map_shingle_sets(docs, similarity, hash_sets, schema)
    )
    min_ids = sets.groupBy("digest").agg(F.min("doc_id").alias("first"))
    representative_id = expr(
        "IF(n_shingles > 0 AND doc_id IS NOT NULL, first, doc_id) AS representative_id"
    )
    return checkpoint_and_cleanup(
        skew_aware_join(sets, min_ids, ["digest"]).select(
            "doc_id", "n_shingles", representative_id
        )
    )


def _find_links(
    docs: DataFrame,
    representatives: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
) -> DataFrame:
    members, sets = _build_candidate_groups(
        docs, representatives, similarity, block_shingles
    )

    def find_tile_pairs(tile: pa.Table) -> pa.Table:
        ids = tile["doc_id"].to_numpy()
        left, right = np.nonzero(
            _adjacency_matrix(tile, similarity) & (ids[:, None] < ids)
        )
        return pa.table({"left_id": ids[left], "right_id": ids[right]})

    tiled_members = _assign_tiles(members.withColumn("in_core", lit(False)))
    return _apply_per_tile(
        tiled_members, sets, find_tile_pairs, "left_id long, right_id long"
    ).distinct()


def _map_shingle_sets(
    docs: DataFrame, similarity: SimilarityConfig, map_fn: Callable, schema: str
) -> DataFrame:
    def map_batches(batches):
        for batch in slice_text_batches(batches):
            sets = shingle_sets(batch["text"], similarity.shingle_words)
            yield from map(pa.record_batch, map_fn(batch["doc_id"], *sets))

    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        map_batches, schema
    )


def _build_candidate_groups(
    docs: DataFrame,
    representatives: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the members of each pivot's candidate group, and their shingle sets."""

    def generate_signatures(ids, shingles, sizes):
        for next_band in (False, True):
            set_indices, columns = compute_signatures(
                shingles, sizes, similarity, next_band
            )
            yield {"doc_id": ids.take(set_indices)} | columns

    def serialize_sets(ids, shingles, sizes):
        yield {"doc_id": ids, "shingles": to_binary(shingles, sizes)}

    texts = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    duplicate_flags = representatives.groupBy("doc_id").agg(
        expr("bool_and(doc_id <> representative_id) AS folded")
    )
    deduplicated = texts.join(
        broadcast_if_small(duplicate_flags.where("folded")), "doc_id", "left_anti"
    )
    schema = "doc_id long, band int, spare int, signature long"
    shared = _find_shared_signatures(
        deduplicated,
        representatives,
        lambda df: _map_shingle_sets(df, similarity, generate_signatures, schema),
    )

    partition_cols = ["doc_id", "band", "spare"]
    frequency_window = Window.partitionBy(*partition_cols).orderBy(
        desc("holders"), desc("pivot")
    )
    members = checkpoint_and_cleanup(
        shared.groupBy(*partition_cols, "holders", "pivot")
        .count()
        .withColumn("so_far", F.sum("count").over(frequency_window))
        .where("so_far > spare")
        .groupBy("pivot", "doc_id")
        .agg(
            expr(f"least(1d, greatest(0.001d, min(band) / {block_shingles})) AS weight")
        )
    )
    members = _with_group_sizes(members)
    member_texts = texts.join(
        broadcast_if_small(members.select("doc_id").distinct()), "doc_id", "left_semi"
    )
    sets = _map_shingle_sets(
        member_texts, similarity, serialize_sets, "doc_id long, shingles binary"
    )
    sets = checkpoint_and_cleanup(sets.where("length(shingles) > 0").distinct())

    large_group_docs = members.where(col("size") > _LARGE_GROUP_SIZE).select("doc_id")
    if large_group_docs.isEmpty():
        return members, sets
    affected_pivots = members.join(large_group_docs, "doc_id", "left_semi").selectExpr(
        "pivot", "true AS crowded"
    )
    flagged = checkpoint_and_cleanup(
        skew_aware_join(members, affected_pivots.distinct(), ["pivot"], "left")
    )
    refined = refine_candidate_groups(flagged.where("crowded"), sets, similarity)
    regrouped = flagged.where("crowded IS NULL").select(*refined.columns).union(refined)
    regrouped = regrouped.groupBy("pivot", "doc_id").agg(
        F.max("weight").alias("weight")
    )
    return _with_group_sizes(checkpoint_and_cleanup(regrouped)), sets


def _with_group_sizes(members: DataFrame) -> DataFrame:
    """Drop singleton groups and add the group's ``size`` and ``n_blocks``, and a ``hub`` flag."""
    groups = members.groupBy("pivot").agg(
        count("*").alias("size"), ceil(F.sum(_to_decimal("weight"))).alias("n_blocks")
    )
    members = skew_aware_join(members, groups.where("size > 1"), ["pivot"])
    return checkpoint_and_cleanup(
        members.withColumn("hub", pmod(F.hash("doc_id"), "size") < _N_HUBS)
    )


def _find_shared_signatures(
    docs: DataFrame,
    representatives: DataFrame,
    signature_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Find shared signatures, with their document frequency (``holders``) and a ``pivot``.

    Skewed signatures are detected by sampling, take both values from the sample, and are salted
    across all tasks. The result stays exact as long as all documents with a signature get the same
    values.
    """
    stride = min(max(representatives.count() // _SKEW_SAMPLE, 10), _MAX_SAMPLE_STRIDE)
    skewed_signatures = (
        signature_fn(docs.where(pmod(xxhash64("doc_id"), stride) == 0))
        .groupBy("signature")
        .agg((count("*") * stride).alias("holders"), F.min("doc_id").alias("pivot"))
        .where(col("holders") >= 4 * stride)
        .orderBy(desc("holders"), "signature")
        .limit(_MAX_COMMON_SIGNATURES)
    )
    salt = when(col("pivot").isNotNull(), xxhash64("doc_id")).otherwise(0)
    signature_window = Window.partitionBy("signature")
    return (
        signature_fn(docs)
        .join(broadcast(checkpoint_and_cleanup(skewed_signatures)), "signature", "left")
        .withColumn("signature", col("signature").bitwiseXOR(salt))
        .select(
            "doc_id",
            "band",
            "spare",
            coalesce("holders", count("*").over(signature_window)).alias("holders"),
            coalesce("pivot", F.min("doc_id").over(signature_window)).alias("pivot"),
        )
        .where("holders > 1")
    )


def _to_decimal(weight_col: str) -> Column:
    """Cast to decimal so sums are order-independent and retried tasks produce the same blocks."""
    return col(weight_col).cast("decimal(7, 6)")


def _block(n_blocks: str) -> Column:
    return pmod(xxhash64("doc_id"), col(n_blocks).cast("long"))


def _block_indices(n_blocks: str) -> Column:
    return sequence(lit(0), expr(n_blocks).cast("long") - 1)


def _mark_cores(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Add ``in_core``: whether a member is in the largest connected component found in its group."""
    with_roots = members.join(roots.distinct(), ["pivot", "doc_id"])
    component_sizes = with_roots.groupBy("pivot", "root").count()
    cores = component_sizes.groupBy("pivot").agg(
        F.max(struct("count", "root"))["root"].alias("core")
    )
    grouped = skew_aware_join(with_roots, cores, ["pivot"]).groupBy(*members.columns)
    return checkpoint_and_cleanup(grouped.agg(expr("bool_or(root = core) AS in_core")))


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Assign tiles (block pairs) that cover each pair of group members unless both are ``in_core``."""
    block_counts = members.groupBy("pivot").agg(
        ceil(F.sum(when(~col("in_core"), _to_decimal("weight")))).alias("n_loose"),
        ceil(F.sum(when(col("in_core"), _to_decimal("weight")).otherwise(0))).alias(
            "n_core"
        ),
    )
    core_block = col("n_loose").cast("long") + _block("n_core")
    block_id = when(col("in_core"), core_block).otherwise(_block("n_loose"))
    return (
        skew_aware_join(members, block_counts.where("n_loose > 0"), ["pivot"])
        .withColumn(
            "other", explode(_block_indices("n_loose + IF(in_core, 0, n_core)"))
        )
        .withColumn(
            "tile",
            shiftleft(least(block_id, "other"), 32) + greatest(block_id, "other"),
        )
    )


def _apply_per_tile(
    tiled_members: DataFrame, sets: DataFrame, compare_fn: Callable, schema: str
) -> DataFrame:
    with_shingles = tiled_members.select("pivot", "tile", "doc_id", "hub").join(
        sets, "doc_id"
    )
    return (
        spread(with_shingles, ["pivot", "tile"])
        .groupBy("pivot", "tile")
        .applyInArrow(compare_fn, schema)
    )


def _adjacency_matrix(tile: pa.Table, similarity: SimilarityConfig) -> np.ndarray:
    """Compute a tile's adjacency matrix from products of its shared-shingle incidence matrix."""
    shingles, sizes = from_binary(tile["shingles"].combine_chunks(), np.uint64)
    order = np.argsort(shingles, kind="stable")
    is_run_start = run_starts(shingles[order])
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    rows = owners(sizes)[order[is_shared]]
    columns = np.cumsum(is_run_start[is_shared]) - 1
    overlaps = np.zeros((len(sizes), len(sizes)))
    chunk_starts = np.flatnonzero(run_starts(columns // _COLUMNS_PER_MATMUL))
    for start, end in zip(chunk_starts, [*chunk_starts[1:], len(columns)]):
        incidence = np.zeros(
            (len(sizes), columns[end - 1] - columns[start] + 1), np.float32
        )
        incidence[rows[start:end], columns[start:end] - columns[start]] = 1
        overlaps += incidence @ incidence.T
    return np.array(
        [similarity.links(row, size + sizes) for row, size in zip(overlaps, sizes)]
    )


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row with the smallest row index in its component, using breadth-first search."""
    labels = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        frontier = [start] if labels[start] < 0 else []
        while len(frontier):
            labels[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels
