"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, coalesce, col, count, explode

from spreadloom.functions.panel import stack_rows
from spreadloom.operators.joins import lookup_join
from spreadloom.shared import materialize, spool


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node in its component, returned as ``parent``.

    Each edge must point from a ``node`` to a smaller ``parent``. A component's root has no row in
    the result. The number of iterations is logarithmic in the length of the longest path.
    """
    edges = spool(edges.select("node", "parent").distinct(), "edges")
    while not _is_star_forest(edges):
        edges = spool(_small_star(materialize(_large_star(edges))), "edges")
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the smallest node in its neighborhood."""
    min_parents = _min_parents(edges).withColumnRenamed("node", "parent")
    joined = lookup_join(edges, min_parents, ["parent"], "node", "left")
    return joined.select(
        "node", coalesce("lowest", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    joined = lookup_join(edges, _min_parents(edges), ["node"], "parent")
    endpoints = explode(array("node", "parent")).alias("node")
    return (
        joined.select(endpoints, col("lowest").alias("parent"))
        .filter("node != parent")
        .distinct()
    )


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = stack_rows(
        {"end": col(name), "is_child": name == "node"} for name in ("node", "parent")
    )
    is_non_leaf_child = bool_or("is_child") & (count("*") > 1)
    nodes = (
        edges.select(endpoints)
        .groupBy("end")
        .agg(is_non_leaf_child.alias("is_tangled"))
    )
    return nodes.filter("is_tangled").isEmpty()
