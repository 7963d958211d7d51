"""Graph operators that handle paths and components of any size in a logarithmic number of joins.

Every iteration is materialized to shared storage, so query plans stay short and losing an
executor recomputes at most part of one iteration.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from meterflow.execution import materialize


def find_roots(edges: DataFrame) -> DataFrame:
    """Resolve ``node, parent`` edges to their roots, returning ``node, root, hops``.

    Each node must have at most one parent and the graph must be acyclic. Roots have no row in the
    input or the result. Each iteration applies pointer jumping twice, tripling the hops covered.
    """
    paths = materialize(
        edges.selectExpr("node", "parent AS root", "1L AS hops", "false AS arrived")
    )
    resolved = []
    while not paths.filter("NOT arrived").isEmpty():
        all_paths = reduce(DataFrame.union, resolved, paths)
        extended = _jump_pointers(
            _jump_pointers(paths.filter("NOT arrived"), all_paths), all_paths
        )
        resolved.append(paths.filter("arrived"))
        paths = materialize(extended)
    return reduce(DataFrame.union, resolved, paths).drop("arrived")


def _jump_pointers(paths: DataFrame, all_paths: DataFrame) -> DataFrame:
    targets = all_paths.toDF("root", "next_root", "next_hops", "next_arrived")
    return paths.join(targets, "root", "left").selectExpr(
        "node",
        "coalesce(next_root, root) AS root",
        "hops + coalesce(next_hops, 0) AS hops",
        "coalesce(next_arrived, true) AS arrived",
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of the undirected edges ``a, b`` with the smallest node in its component.

    Returns ``node, component``; a component's smallest node has no row. Each iteration links every
    node to its smallest neighbour and contracts the resulting trees to their roots. The node count
    at least halves every two iterations, and no step collects a node's adjacency list.
    """
    oriented_edges = edges.filter("a <> b").selectExpr(
        "greatest(a, b) AS a", "least(a, b) AS b"
    )
    edges = materialize(oriented_edges.distinct())
    if edges.isEmpty():
        return edges.limit(0).toDF("node", "component")
    parents = edges.groupBy("a").agg(F.min("b")).toDF("node", "parent")
    labels = find_roots(parents).selectExpr("node", "root AS component")
    root_labels = connected_components(
        _relabel(_relabel(edges, "a", labels), "b", labels)
    )
    return materialize(_relabel(labels, "component", root_labels).union(root_labels))


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined = df.join(labels.toDF(column, "label"), column, "left")
    return joined.withColumn(column, coalesce("label", column)).select(df.columns)
