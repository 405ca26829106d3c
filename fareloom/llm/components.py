"""Connected components for distributed edge lists and for small in-memory graphs within a task."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, greatest, least

from fareloom.workspace import materialize_as_parquet


def connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Return each non-root ``node`` with its component's root (the smallest node) as ``parent``.

    Alternates large-star and small-star steps (Kiveris et al., 2014). These never increase the edge
    count, converge quickly even on long chains, and use only min aggregations and joins, so no task
    has to collect all edges of a high-degree node. Each iteration is materialized.
    """
    endpoints = greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias(
        "parent"
    )
    edges = input_edges.select(*endpoints)
    while True:
        edges = materialize_as_parquet(
            edges.filter("node != parent").distinct(), "component-links"
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def min_component_ids(ids: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the minimum id in each node's component. ``src`` and ``dst`` index into ``ids``."""
    labels = np.arange(len(ids))
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while (labels != labels[labels]).any():
            labels = labels[labels]
        unmerged = labels[src] != labels[dst]
        src = labels[src[unmerged]]
        dst = labels[dst[unmerged]]
    min_ids = ids.copy()
    np.minimum.at(min_ids, labels, ids)
    return min_ids[labels]


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's own minimum parent, if it has one."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    return edges.join(grandparents, "parent", "left").selectExpr(
        "node", "nvl(least, parent) AS parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    joined = edges.join(_min_parents(edges), "node")
    return joined.selectExpr(
        "if(parent = least, node, parent) AS node", "least AS parent"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a parent has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, is_child)"
    )
    is_non_leaf_child = bool_or("is_child") & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_non_leaf_child.alias("crowded"))
        .filter("crowded")
        .count()
        == 0
    )
