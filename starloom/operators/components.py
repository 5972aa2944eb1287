"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from starloom.operators.joins import KeySource, lookup
from starloom.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edge list ``(a, b)`` to a representative node of its ``component``.

    Self-loops are ignored. Each iteration ranks the nodes in a new pseudo-random order and merges
    every node into the lowest-ranked of itself and its neighbours. This removes a constant fraction
    of the nodes regardless of topology, so even a long chain takes O(log n) iterations.
    """
    mappings = []
    edges = _normalize_edges(edges)
    while not edges.isEmpty():
        ranks = [_rank_node(side, step=len(mappings)) for side in ("a", "b")]
        targets = edges.withColumns(
            {"to": least(*ranks), "node": explode(array("a", "b"))}
        )
        mapping = targets.groupBy("node").agg(F.min("to")["node"].alias("component"))
        mapping = materialize(mapping, "merges")
        mappings.append(mapping)
        merged, nodes = edges, KeySource(edges, "a", "b")
        for side in ("a", "b"):
            joined = lookup(
                merged, mapping.withColumnRenamed("node", side), side, key_source=nodes
            )
            merged = joined.drop(side).withColumnRenamed("component", side)
        edges = _normalize_edges(merged)

    if not mappings:
        return edges.toDF("node", "component")
    components = mappings.pop()
    for mapping in reversed(mappings):
        resolved = lookup(
            mapping, components.toDF("component", "final"), "component", "left"
        )
        final_component = coalesce("final", "component").alias("component")
        components = materialize(resolved.select("node", final_component), "components")
    return components


def _rank_node(node_col: str, step: int) -> Column:
    return struct(
        xxhash64(lit(step), node_col).alias("rank"), col(node_col).alias("node")
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return materialize(ordered.where(col("a") != col("b")).distinct(), "edges")
