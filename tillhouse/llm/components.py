"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.joins import HotKeySalter
from tillhouse.sources.staging import Staging


def connected_components(links_df: DataFrame, staging: Staging) -> DataFrame:
    """Return each linked ``doc_id`` with its ``component_id``, the smallest id in its component.

    ``links_df`` has two id columns. Self-loops and edges with a null endpoint are ignored.
    The number of iterations is logarithmic in component size, and each one is materialised.
    """
    endpoints_df = links_df.toDF("one", "other")
    edges_df = endpoints_df.where("one != other").select(
        F.greatest("one", "other").alias("doc_id"),
        F.least("one", "other").alias("parent"),
    )
    steps = cycle([_large_star, _small_star])
    while True:
        edges_df = staging.freeze(edges_df.distinct())
        nodes_df = staging.freeze(
            edges_df.union(edges_df.select("parent", "doc_id"))
            .groupBy(F.col("doc_id").alias("node"))
            .agg(
                F.min(F.least("doc_id", "parent")).alias("least"),
                F.count("*").alias("count"),
            )
        )
        # Converged once the graph is a star forest: every non-root node has exactly one edge.
        if not nodes_df.where("least < node AND count > 1").count():
            return nodes_df.select(
                F.col("node").alias("doc_id"), F.col("least").alias("component_id")
            )
        edges_df = next(steps)(edges_df, nodes_df)


def _large_star(edges_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_df = edges_df.select("doc_id", F.col("parent").alias("node"))
    joined_df = HotKeySalter(nodes_df, "node").join(larger_df, nodes_df)
    return joined_df.select("doc_id", F.col("least").alias("parent"))


def _small_star(edges_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    smaller_df = edges_df.select("parent", F.col("doc_id").alias("node"))
    joined_df = HotKeySalter(nodes_df, "node").join(smaller_df, nodes_df)
    return joined_df.selectExpr(
        "if(parent = least, node, parent) AS doc_id", "least AS parent"
    )
