"""Root resolution and connected components for graphs of any depth, in a logarithmic number of iterations.

Each iteration is materialized to shared storage to truncate lineage, so losing an executor costs one iteration.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct

from loanloom.functions.measures import coalesce_zero
from loanloom.operators.grids import union_all
from loanloom.operators.joins import lookup
from loanloom.scratch import materialize

# Each iteration doubles the distance covered, so a path still unresolved after this many must contain a cycle.
_CYCLE_PASSES = 48


def trace_roots(edges: DataFrame, weights: Sequence[str] = ()) -> DataFrame:
    """Find each node's root by pointer jumping, summing ``weights`` along the path.

    ``edges`` has one row per ``node`` that has a ``parent``, and should be cheap to read more than once.
    Returns ``node``, ``parent``, ``root`` and the summed weights.
    """
    paths = edges.select(
        "node",
        "parent",
        col("parent").alias("root"),
        *weights,
        lit(False).alias("_done"),
    )
    for _ in range(_CYCLE_PASSES):
        next_hops = paths.select(
            struct("root", *weights, "_done").alias("_onward"),
            col("node").alias("root"),
        )
        extended_paths = lookup(
            paths.filter(~col("_done")), next_hops, ["root"]
        ).select(
            "node",
            "parent",
            coalesce("_onward.root", "root").alias("root"),
            *[
                (col(name) + coalesce_zero(f"_onward.{name}")).alias(name)
                for name in weights
            ],
            coalesce("_onward._done", lit(True)).alias("_done"),
        )
        paths = materialize(paths.filter("_done").unionByName(extended_paths))
        if paths.filter(~col("_done")).isEmpty():
            return paths.drop("_done")
    raise ValueError("the links form a cycle")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of the undirected edges (``a``, ``b``) with the smallest node in its component.

    Returns ``node`` and ``component``, omitting nodes that are their own label. Each iteration links
    every node to its smallest neighbour and contracts the resulting trees to their roots, which at least
    halves the number of active nodes every two iterations.
    """
    root_mappings = []
    active_edges = materialize(_distinct_edges(edges))
    while not active_edges.isEmpty():
        min_neighbours = active_edges.groupBy(col("a").alias("node")).agg(
            F.min("b").alias("parent")
        )
        roots = trace_roots(min_neighbours).drop("parent")
        root_mappings.append(roots)
        active_edges = materialize(
            _distinct_edges(_relabel(_relabel(active_edges, "a", roots), "b", roots))
        )
    if not root_mappings:
        return active_edges.toDF("node", "component")
    if len(root_mappings) > 1:
        root_mappings = [
            trace_roots(
                union_all(root_mappings).withColumnRenamed("root", "parent")
            ).drop("parent")
        ]
    return root_mappings[0].withColumnRenamed("root", "component")


def _distinct_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the larger node ``a`` to the smaller node ``b``, dropping duplicates and self-loops."""
    oriented_edges = edges.select(
        greatest("a", "b").alias("a"), least("a", "b").alias("b")
    )
    return oriented_edges.filter(col("a") != col("b")).distinct()


def _relabel(edges: DataFrame, endpoint_col: str, roots: DataFrame) -> DataFrame:
    joined_df = lookup(
        edges, roots.withColumnRenamed("node", endpoint_col), [endpoint_col]
    )
    return joined_df.withColumn(endpoint_col, coalesce("root", endpoint_col)).drop(
        "root"
    )
