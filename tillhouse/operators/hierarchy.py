"""Traversal of parent-child hierarchies of any depth, including those with orphans or cycles."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.sources.staging import Staging


def build_ancestor_chains(
    df: DataFrame, node_col: str, parent_col: str, staging: Staging
) -> DataFrame:
    """Return each node with its ``chain``: the node followed by its ancestors, without repeats.

    A chain ends at a null parent, in which case ``reaches_top`` is true, or at a parent that is
    missing from ``df`` or already in the chain. ``node_col`` must be unique.

    Uses pointer doubling: each iteration joins every incomplete chain to the chain of its next
    ancestor, so a depth of 1,000 takes ten iterations.
    """
    chains_df = df.selectExpr(
        f"{node_col} AS node",
        f"array({node_col}) AS chain",
        f"{parent_col} AS next",
        f"{parent_col} IS NOT NULL AS growing",
    )
    while not chains_df.where("growing").isEmpty():
        chains_df = staging.freeze(
            chains_df.where("NOT growing").unionByName(_double_chains(chains_df))
        )
    return chains_df.selectExpr(
        f"node AS {node_col}", "chain", "next IS NULL AS reaches_top"
    )


def _double_chains(chains_df: DataFrame) -> DataFrame:
    next_chains_df = chains_df.selectExpr(
        "node AS next", "struct(chain, next, growing) AS rest"
    )
    return (
        chains_df.where("growing")
        .join(next_chains_df, "next", "left")
        .selectExpr(
            "node",
            "if(rest IS NULL, chain, array_union(chain, rest.chain)) AS chain",
            "if(rest IS NULL, next, rest.next) AS next",
            "rest IS NOT NULL AND rest.growing AND NOT array_contains(chain, rest.next) AS growing",
        )
    )
