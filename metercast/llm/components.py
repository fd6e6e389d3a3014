"""Distributed connected components on Spark DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, expr, greatest, least

from metercast.llm.tables import checkpoint_and_cleanup
from metercast.operators.joins import skew_aware_join


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest id in its component.

    Roots are omitted from the output. In each iteration, a node picks its smallest neighbour as its
    parent; the edge to the parent is redirected to the grandparent, and its other edges move to the
    parent (Liu and Tarjan, 2019). Path lengths halve each iteration. High-degree nodes only go
    through aggregations and lookup joins.
    """
    id_cols = edge_list.columns
    edges = edge_list.select(
        greatest(*id_cols).alias("node"), least(*id_cols).alias("target")
    )
    edges = checkpoint_and_cleanup(edges.where("node <> target").distinct())
    while True:
        parents = edges.groupBy("node").agg(F.min("target").alias("parent"))
        with_parents = skew_aware_join(edges, parents, ["node"])
        with_parents = skew_aware_join(
            with_parents, parents.toDF("target", "next"), ["target"], "left"
        )
        source = expr("IF(target = parent, node, parent)")
        target = coalesce("next", "target")
        changed = (col("target") != col("parent")) | col("next").isNotNull()
        edges = checkpoint_and_cleanup(
            with_parents.where(source != target)
            .groupBy(greatest(source, target), least(source, target))
            .agg(bool_or(changed))
            .toDF("node", "target", "moved")
        )
        if not edges.where("moved").count():
            return edges.select("node", col("target").alias("root"))
