"""Connected components of a graph given as a table of edges.

The edges are rewritten in turn by two steps until nothing changes.  The
large-star step connects every node's larger neighbours to the smallest node
it knows, and the small-star step does so for the smaller ones and the node
itself.  In the end each node has one edge, to the smallest node of its
component.  A chain of n links shrinks by a constant factor a round, so rounds
grow with the logarithm of the chain, not with its length.

Every step is an aggregation with a join back on the node, both of which split
a node that holds many of the edges.  Each round's edges are written out, so
the plan does not grow and a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewise.session import materialize


def _star(edges: DataFrame) -> DataFrame:
    """``u, v``: from each ``v`` that ``u`` knows to the smallest node of
    ``u`` and all of those."""
    least = edges.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return edges.join(least, "u")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _star(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    linked = _star(down).select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
    return linked.where("u != v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node that has an edge to another node;
    ``component`` is its component's smallest node.

    ``edges`` has two columns of one sortable type, in either direction;
    repeated edges, self-loops and edges with a null end add nothing.  An empty
    table gives an empty result.
    """
    a, b = edges.columns
    edges = materialize(edges.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u != v").distinct())
    before = None
    while True:
        edges = materialize(_small_star(_large_star(edges)))
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        before = now
