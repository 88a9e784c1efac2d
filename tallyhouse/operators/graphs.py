"""Iterative graph algorithms that converge in a logarithmic number of iterations."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, struct

from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.plans.scratch import pin, checkpoint_with_metrics

# Each iteration doubles the path length, so only a cycle can exceed this limit.
_MAX_ITERATIONS = 64


def resolve_chains(links: DataFrame) -> DataFrame:
    """Resolve each node to the terminal node of its chain using pointer jumping.

    `links` has one row per `node`, with a `value` and its `next` node (null for terminal nodes). Chains may merge
    but must not contain cycles. Returns each `node`, the `value` of its terminal node and `steps`, the number of
    nodes on the path including both endpoints.
    """
    active_paths, unresolved_count = _checkpoint_paths(
        links.select("node", "next", "value", lit(1).cast("bigint").alias("steps"))
    )
    resolved_paths: list[DataFrame] = []
    for _ in range(_MAX_ITERATIONS):
        all_paths = reduce(DataFrame.unionByName, resolved_paths, active_paths)
        if not unresolved_count:
            return all_paths.drop("next")
        successors = all_paths.select(
            col("node").alias("next"), struct("next", "value", "steps").alias("onward")
        )
        resolved_paths.append(active_paths.filter(col("next").isNull()))
        extended_paths = skew_aware_join(
            active_paths.filter(col("next").isNotNull()), successors, "next"
        ).select(
            "node",
            "onward.next",
            "onward.value",
            (col("steps") + col("onward.steps")).alias("steps"),
        )
        active_paths, unresolved_count = _checkpoint_paths(extended_paths)
    raise ValueError("The links contain a cycle.")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label nodes with the minimum node of their component, given undirected `edges` (columns `a` and `b`).

    Returns `node` and `component` for all nodes except each component's minimum. Each iteration links every node to
    its smallest neighbor and contracts the resulting trees, which at least halves the graph every two iterations.
    """
    contractions = []
    edges, edge_count = _checkpoint_edges(edges)
    while edge_count:
        roots = _find_tree_roots(edges)
        contractions.append(roots)
        edges, edge_count = _checkpoint_edges(
            remap_values(remap_values(edges, "a", roots), "b", roots, keys_like=edges)
        )

    labels = contractions.pop() if contractions else edges.toDF("node", "component")
    for roots in reversed(contractions):
        labels = pin(remap_values(roots, "component", labels).unionByName(labels))
    return labels


def remap_values(
    df: DataFrame,
    column: str,
    mapping: DataFrame,
    *,
    keys_like: DataFrame | None = None
) -> DataFrame:
    """Replace values in `column` using a two-column (old, new) `mapping`, leaving unmapped values unchanged."""
    joined = skew_aware_join(
        df, mapping.toDF(column, "_new"), column, "left", keys_like=keys_like
    )
    return joined.withColumn(column, coalesce("_new", column)).drop("_new")


def _find_tree_roots(edges: DataFrame) -> DataFrame:
    """Find the root of each node that has a smaller neighbor, treating its smallest neighbor as its parent."""
    parents = edges.groupBy(col("a").alias("node")).agg(F.min("b").alias("value"))
    non_roots = parents.select(col("node").alias("value"), col("node").alias("next"))
    roots = resolve_chains(
        skew_aware_join(
            parents,
            non_roots,
            "value",
            "left",
            keys_like=edges.withColumnRenamed("b", "value"),
        )
    )
    return roots.select("node", col("value").alias("component"))


def _checkpoint_paths(paths: DataFrame) -> tuple[DataFrame, int]:
    checkpointed, metrics = checkpoint_with_metrics(paths, unfinished=count("next"))
    return checkpointed, metrics["unfinished"]


def _checkpoint_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint and count the distinct edges, dropping self-loops and orienting each edge so that `a` > `b`."""
    oriented = edges.select(greatest("a", "b").alias("a"), least("a", "b").alias("b"))
    checkpointed, metrics = checkpoint_with_metrics(
        oriented.filter(col("a") != col("b")).distinct(), edges=count("*")
    )
    return checkpointed, metrics["edges"]
