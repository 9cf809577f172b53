"""Connected components of an undirected graph.

Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). The edge count never grows, and a path of n nodes converges in about log2(n) iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.operators.joins import join_aggregate
from millwright.scratch import keep_only_result, materialize


@keep_only_result
def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``NODE`` in an edge list to its ``ROOT``, the smallest node in its component.

    Root nodes and isolated nodes are omitted.
    """
    src, dst = edges.columns
    oriented_edges = edges.select(
        F.greatest(src, dst).alias("NODE"), F.least(src, dst).alias("PARENT")
    )
    parent_edges = materialize(
        oriented_edges.filter(F.col("NODE") != F.col("PARENT")).distinct(), "links"
    )
    while not _has_converged(parent_edges):
        parent_edges = materialize(
            _small_star(materialize(_large_star(parent_edges), "links")), "links"
        )
    return parent_edges.withColumnRenamed("PARENT", "ROOT")


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("NODE").agg(F.min("PARENT").alias("SMALLEST"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Repoint each edge from its parent to that parent's smallest parent, if it has one."""
    joined = join_aggregate(
        edges, _get_min_parents(edges).withColumnRenamed("NODE", "PARENT"), "PARENT"
    )
    return joined.select("NODE", F.coalesce("SMALLEST", "PARENT").alias("PARENT"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its other parents to its smallest parent."""
    child = F.when(F.col("PARENT") == F.col("SMALLEST"), F.col("NODE")).otherwise(
        F.col("PARENT")
    )
    joined = join_aggregate(edges, _get_min_parents(edges), "NODE")
    return joined.select(
        child.alias("NODE"), F.col("SMALLEST").alias("PARENT")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.unpivot([], ["NODE", "PARENT"], "ROLE", "MEMBER").groupBy(
        "MEMBER"
    )
    node_status = endpoints.agg(
        (F.bool_or(F.col("ROLE") == "NODE") & (F.count("*") > 1)).alias("UNSETTLED")
    )
    return node_status.agg(F.count_if("UNSETTLED")).first()[0] == 0
