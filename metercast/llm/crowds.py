"""Refine candidate groups where many documents share signatures, such as templated pages.

Large groups that share a member form one cluster (the ``crowd`` column). Each shingle set is
reduced to its *deviations*, its symmetric difference with the cluster's template. Two sets differ
exactly where their deviations do. A set's *excess* is its number of deviations minus its half of
the differences allowed by the similarity threshold. Two sets then match if and only if

    excess + other excess <= 2 * common deviations.

A pair therefore only needs to be grouped on its rarest shared deviation, and only if both sets have
enough higher-frequency deviations left. The template does not affect the matches, but a good one
yields fewer candidates.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
)

from metercast.llm.arrays import from_binary
from metercast.llm.components import connected_components
from metercast.llm.partenum import SimilarityConfig
from metercast.llm.tables import checkpoint_and_cleanup
from metercast.operators.joins import skew_aware_join

# Approximate number of members sampled to build a cluster's template by majority vote.
_CONSENSUS_SAMPLE_SIZE = 32
# Sentinel for pairs with no shared deviation. Added to every set; sorts before all shingles.
_NO_DEVIATION = -1
_DEVIATION_SCHEMA = (
    "crowd long, doc_id long, variant long, excess long, deviations array<long>"
)


def refine_candidate_groups(
    members: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Regroup ``members`` (``pivot``, ``doc_id``, ``weight``) without losing any matching pair.

    ``shingle_sets`` holds their ``shingles``, and ``weight`` is the fraction of a block that a
    member occupies. A cluster keeps its original groups if refining would add members or pairs.
    """
    clustered = _assign_clusters(members)
    deviations = _compute_deviations(clustered, shingle_sets, similarity)
    coarse = members.join(clustered.drop("weight"), "doc_id").select(
        "crowd", "pivot", "doc_id"
    )
    fine = _group_by_deviation(deviations, similarity).withColumn("fine", lit(True))
    all_groups = checkpoint_and_cleanup(
        fine.union(coarse.withColumn("fine", lit(False)))
    )

    signed_count = expr("IF(fine, 1d, -1d) * count")
    is_cheaper = (F.sum(signed_count) <= 0) & (F.sum(signed_count * col("count")) <= 0)
    group_sizes = all_groups.groupBy("crowd", "fine", "pivot").count()
    choices = group_sizes.groupBy("crowd").agg(is_cheaper.alias("fine"))
    selected = skew_aware_join(all_groups, choices, ["crowd", "fine"]).select(
        "pivot", "doc_id"
    )
    return selected.join(clustered, "doc_id").select("pivot", "doc_id", "weight")


def _assign_clusters(members: DataFrame) -> DataFrame:
    """Return each member's ``doc_id``, ``weight`` and cluster id (``crowd``)."""
    doc_nodes = members.groupBy("doc_id").agg(
        F.min("pivot").alias("node"), F.max("weight").alias("weight")
    )
    roots = connected_components(
        members.join(doc_nodes, "doc_id").select("pivot", "node")
    )
    cluster_id = coalesce("root", "node").alias("crowd")
    return checkpoint_and_cleanup(
        skew_aware_join(doc_nodes, roots, ["node"], "left").select(
            "doc_id", "weight", cluster_id
        )
    )


def _compute_deviations(
    clustered: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return one row per set and ``deviation``. ``variant`` distinguishes sets with the same id.

    ``excess`` is scaled by the threshold's numerator plus denominator to keep it an integer.
    """
    numerator, denominator = similarity.ratio

    def build_template(key: tuple, sample: pa.Table) -> pa.Table:
        shingles, _ = from_binary(sample["shingles"].combine_chunks(), np.int64)
        distinct, counts = np.unique(shingles, return_counts=True)
        template = distinct[2 * counts > len(sample)]
        return pa.table(
            {"crowd": [key[0]], "n_blocks": [key[1]], "template": [template.tobytes()]}
        )

    def diff_against_template(block: pa.Table, templates: pa.Table) -> pa.Table:
        template = np.frombuffer(b"".join(templates["template"].to_pylist()), np.int64)
        block_sets = [
            np.frombuffer(packed, np.int64) for packed in block["shingles"].to_pylist()
        ]
        diffs = [
            np.setxor1d(shingles, template, assume_unique=True)
            for shingles in block_sets
        ]
        excess = [
            len(d) * (denominator + numerator) - len(s) * (denominator - numerator)
            for d, s in zip(diffs, block_sets)
        ]
        with_sentinel = [np.append(diff, _NO_DEVIATION) for diff in diffs]
        return (
            block.select(["crowd", "doc_id", "variant"])
            .append_column("excess", pa.array(excess, pa.int64()))
            .append_column("deviations", pa.array(with_sentinel, pa.list_(pa.int64())))
        )

    n_blocks = ceil(F.sum(col("weight").cast("decimal(7, 6)"))).cast("long")
    sizes = clustered.groupBy("crowd").agg(
        count("*").alias("size"), n_blocks.alias("n_blocks")
    )
    with_sizes = checkpoint_and_cleanup(skew_aware_join(clustered, sizes, ["crowd"]))
    sample = with_sizes.where(
        pmod(F.hash("doc_id"), "size") < _CONSENSUS_SAMPLE_SIZE
    ).join(shingle_sets, "doc_id")
    templates = checkpoint_and_cleanup(
        sample.groupBy("crowd", "n_blocks").applyInArrow(
            build_template, "crowd long, n_blocks long, template binary"
        )
    ).selectExpr("crowd", "explode(sequence(0L, n_blocks - 1)) AS block", "template")
    blocks = with_sizes.join(shingle_sets, "doc_id").selectExpr(
        "crowd",
        "pmod(xxhash64(doc_id), n_blocks) AS block",
        "doc_id",
        "xxhash64(shingles) AS variant",
        "shingles",
    )
    cogrouped = blocks.groupBy("crowd", "block").cogroup(
        templates.groupBy("crowd", "block")
    )
    deviations = checkpoint_and_cleanup(
        cogrouped.applyInArrow(diff_against_template, _DEVIATION_SCHEMA)
    )
    return deviations.withColumn("deviation", explode("deviations")).drop("deviations")


def _group_by_deviation(
    deviations: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build groups (``crowd``, ``pivot``, ``doc_id``) on the deviations that can yield a match.

    A set's ``reach`` at a deviation is the largest excess it can match if the pair shares no rarer
    deviation. In a matching pair, the set with the smaller excess has ``reach >= excess``, making
    it an anchor for that deviation. A set therefore joins a group only if its reach covers some
    anchor's excess and some anchor's reach covers its own excess.
    """
    keys = ["crowd", "deviation"]
    shared = checkpoint_and_cleanup(
        deviations.groupBy(*keys).count().where("count > 1")
    )
    frequency_window = Window.partitionBy("doc_id", "variant").orderBy(
        desc("count"), "deviation"
    )
    max_overlap = row_number().over(frequency_window).cast("long") - 1
    reach = 2 * sum(similarity.ratio) * max_overlap - col("excess")
    ranked = checkpoint_and_cleanup(
        skew_aware_join(deviations, shared, keys).withColumn("reach", reach)
    )
    anchors = ranked.where("reach >= excess").groupBy(*keys)
    bounds = anchors.agg(F.min("excess").alias("least"), F.max("reach").alias("most"))
    candidates = skew_aware_join(ranked, bounds, keys).where(
        "reach >= least AND excess <= most"
    )

    # Sets close to the template already share the sentinel group, so skip groups of only such sets.
    set_window = Window.partitionBy("doc_id", "variant")
    candidates = checkpoint_and_cleanup(
        candidates.withColumn(
            "close", bool_or(col("deviation") == _NO_DEVIATION).over(set_window)
        )
    )
    groups = candidates.groupBy(*keys).agg(
        F.min("doc_id").alias("pivot"),
        F.max("doc_id").alias("last"),
        bool_and("close").alias("all_close"),
    )
    required_groups = groups.where(
        f"pivot < last AND (deviation = {_NO_DEVIATION} OR NOT all_close)"
    )
    return (
        skew_aware_join(candidates, required_groups, keys)
        .select("crowd", "pivot", "doc_id")
        .distinct()
    )
