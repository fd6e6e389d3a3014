"""A manifest that commits to a whole data set, with a Merkle proof for every document.

Each source has a Merkle tree over its documents, and those trees' roots are the leaves of a
top-level tree. A node's rank, written in base ``arity``, encodes its path. Aggregating one digit at
a time therefore nests a block of leaves into its subtree within one partition, and unnesting it
propagates the sibling hashes to every leaf. Proofs for the block roots are built recursively, so no
row or task ever holds more than one block, regardless of source size.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    first,
    flatten,
    inline,
    lit,
    octet_length,
    sha2,
    spark_partition_id,
    struct,
    transform,
    when,
)

from metercast.functions.numbers import ColumnOrName, as_column, ceil_div, floor_div
from metercast.llm.tables import checkpoint_and_cleanup
from metercast.operators.ordering import number_all, with_row_number
from metercast.session import spread

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# The left and right sibling hashes at each level, ordered from leaf to root.
PROOF_TYPE = "array<struct<left: array<string>, right: array<string>>>"

_BLOCK_KEY = ["tree", "block"]


def _digest(*parts: ColumnOrName) -> Column:
    """Return the lowercase hex SHA-256 of the concatenated strings and string arrays."""
    return sha2(concat_ws("", *parts), 256)


def leaf(fields: Sequence[ColumnOrName] = FIELDS) -> Column:
    """Return a row's leaf hash, encoding each field as ``<bytes>:<value>``, or ``-`` if null."""

    def encode_field(field: ColumnOrName) -> Column:
        value = as_column(field).cast("string")
        return coalesce(concat(octet_length(value), lit(":"), value), lit("-"))

    return _digest(*map(encode_field, fields))


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = FIELDS,
    carry: Sequence[str] = (),
    arity: int = 3,
    block_levels: int = 6,
) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``leaf``, ``subroot``, ``root`` and ``proof``.

    Each source's leaves are sorted by ``doc_id``. Groups of ``arity`` nodes, including any partial
    last group, are hashed into parents until one node remains. Sources are sorted in byte order.

    Null sources and ids sort first, and null fields hash differently from empty ones. Every row is
    a leaf, including duplicates; rows with the same id are sorted by hash. Texts are hashed in full
    at read time and never shuffled. Empty input produces no rows and therefore no root. Other
    columns are ignored.

    Args:
        fields: Columns included in the leaf hash.
        carry: Extra columns to pass through. Output columns with the same name take precedence.
        block_levels: Number of tree levels nested in one row. Does not affect the result.
    """
    if arity < 2 or block_levels < 1:
        raise ValueError(
            "a tree needs an arity of two or more, and a block at least one level"
        )
    output_cols = ("leaf", "subroot", "root", "proof")
    payload_cols = [
        name
        for name in dict.fromkeys(("doc_id", "source", *carry))
        if name not in output_cols
    ]
    leaves = docs.select(
        coalesce(concat(lit("+"), "source"), lit("")).alias("tree"),
        leaf(fields).alias("hash"),
        struct(*payload_cols).alias("load"),
        # Duplicate rows are interchangeable; this tiebreaker lets the ranking distribute them.
        spark_partition_id().alias("task"),
    )
    ranked = with_row_number(
        checkpoint_and_cleanup(leaves),
        ["tree"],
        ["load.doc_id", "hash", "task"],
        "place",
    )
    nodes = ranked.selectExpr(
        "tree", "place - 1 AS rank", "place_total AS size", "hash", "load"
    )
    n_sources, max_tree_size = (
        nodes.where("rank = 0").agg(count("*"), F.max("size")).first()
    )
    forest = _MerkleForest(arity, block_levels)

    def init_root_proof(root: DataFrame) -> DataFrame:
        return root.withColumns(
            {"proof": array().cast(PROOF_TYPE), "roots": array("hash")}
        )

    def prove_subroots(subroots: DataFrame) -> DataFrame:
        ranked_subroots = number_all(subroots, ["tree"], "place").selectExpr(
            "'' AS tree",
            "place - 1 AS rank",
            f"{n_sources}L AS size",
            "hash",
            "tree AS load",
        )
        return forest.prove(ranked_subroots, n_sources, init_root_proof).selectExpr(
            "load AS tree", "0L AS load", "proof", "array_prepend(roots, hash) AS roots"
        )

    proofs = forest.prove(nodes, max_tree_size or 0, prove_subroots)
    return proofs.selectExpr(
        "load.*", "hash AS leaf", "roots[0] AS subroot", "roots[1] AS root", "proof"
    )


def flatten_proof(proof: ColumnOrName = "proof") -> Column:
    """Flatten a proof into an array of hashes, ordered by level and then left to right."""
    return flatten(transform(proof, lambda step: concat(step["left"], step["right"])))


def verify_proofs(
    entries: DataFrame, leaf_hash: ColumnOrName | None = None
) -> DataFrame:
    """Add ``folded_root``, recomputed from the leaf and its ``proof``, and a ``verified`` flag.

    ``leaf_hash`` defaults to the :func:`leaf` of the row's current values. Each row is checked
    independently against its ``root``; rows without a proof fail verification. The output columns
    overwrite any with the same names.
    """
    computed_root = aggregate(
        "proof",
        leaf() if leaf_hash is None else leaf_hash,
        lambda node, step: _digest(step["left"], node, step["right"]),
    )
    verified = coalesce(col("folded_root") == col("root"), lit(False))
    return entries.withColumn("folded_root", computed_root).withColumn(
        "verified", verified
    )


@dataclass(frozen=True)
class _MerkleForest:
    """Builds Merkle trees from a DataFrame of nodes.

    Each node has a ``tree`` key, that tree's ``size``, a ``rank``, a ``hash`` and a payload
    (``load``).
    """

    arity: int
    block_levels: int

    def prove(
        self,
        nodes: DataFrame,
        max_tree_size: int,
        prove_roots: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Add ``proof`` and ``roots`` to each node, using ``prove_roots`` for the tree roots."""
        sufficient_depths = (
            n for n in range(1, self.block_levels) if self.arity**n >= max_tree_size
        )
        n_levels = next(sufficient_depths, self.block_levels)
        width = self.arity**n_levels
        blocks = checkpoint_and_cleanup(self._nest(nodes, n_levels))
        block_roots = blocks.select(
            "tree",
            col("block").alias("rank"),
            ceil_div("size", width).alias("size"),
            "node.hash",
            col("block").alias("load"),
        )
        block_proofs = (
            self.prove(block_roots, -(-max_tree_size // width), prove_roots)
            if max_tree_size > width
            else prove_roots(block_roots)
        )
        combined = blocks.unionByName(
            block_proofs.selectExpr("tree", "load AS block", "proof", "roots"), True
        )
        agg_exprs = (
            first(name, True).alias(name) for name in ("size", "node", "proof", "roots")
        )
        return self._unnest(
            spread(combined, _BLOCK_KEY).groupBy(*_BLOCK_KEY).agg(*agg_exprs), n_levels
        )

    def _has_several(self, level: int) -> Column:
        """Check if the tree has multiple nodes at ``level``. If not, its root propagates unchanged."""
        return col("size") > self.arity**level

    def _nest(self, nodes: DataFrame, n_levels: int) -> DataFrame:
        digits = {
            f"digit_{level}": (
                floor_div("rank", self.arity**level) % self.arity
            ).cast("int")
            for level in range(n_levels)
        }
        block = floor_div("rank", self.arity**n_levels)
        df = nodes.withColumns(
            digits | {"block": block, "node": struct("hash", "load")}
        )
        df = spread(df, _BLOCK_KEY)
        remaining_digits = list(digits)
        for level in range(n_levels):
            siblings = collect_list(
                struct(col(remaining_digits.pop(0)).alias("digit"), "node")
            )
            children = array_sort(siblings, lambda a, b: a["digit"] - b["digit"])[
                "node"
            ]
            hashes = col("children.hash")
            parent = when(self._has_several(level), _digest(hashes)).otherwise(
                hashes[0]
            )
            df = (
                df.groupBy(*_BLOCK_KEY, "size", *remaining_digits)
                .agg(children.alias("children"))
                .withColumn("node", struct(parent.alias("hash"), "children"))
            )
        return df.drop("children")

    def _unnest(self, df: DataFrame, n_levels: int) -> DataFrame:
        def with_proof(child: Column, i: Column) -> Column:
            left = F.slice("run", 1, i)
            right = F.slice("run", i + 2, self.arity)
            step = struct(left.alias("left"), right.alias("right"))
            proof = when(col("counts"), concat(array(step), "proof"))
            return struct(child.alias("node"), coalesce(proof, "proof").alias("proof"))

        for level in reversed(range(n_levels)):
            df = df.withColumns(
                {"run": col("node.children.hash"), "counts": self._has_several(level)}
            ).select(
                "tree", "size", "roots", inline(transform("node.children", with_proof))
            )
        return df.select("tree", "node.hash", "node.load", "proof", "roots")
