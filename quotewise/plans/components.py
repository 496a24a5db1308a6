"""Connected components of customers and traders linked by trades.

Customers and traders are the nodes of one graph, with an edge for each
customer-trader pair that traded.  A node is a pair of its kind and id; customers
sort first, so a component's smallest node is its smallest customer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotewise.operators.components import connected_components

_KINDS = ("customer", "trader")


def _node(kind: str, name: str) -> Column:
    return F.struct(F.lit(_KINDS.index(kind)).alias("kind"), F.col(name).cast("bigint").alias("id"))


def trading_components(trades: DataFrame) -> DataFrame:
    """(node_type, node_id, component_id): component_id is the smallest
    customer id connected to the node."""
    pairs = trades.where(F.col("customer_id").isNotNull() & F.col("trader_id").isNotNull()).select("customer_id", "trader_id").distinct()
    placed = connected_components(pairs.select(_node("customer", "customer_id").alias("a"), _node("trader", "trader_id").alias("b")))
    return placed.select(
        F.when(F.col("node.kind") == 0, _KINDS[0]).otherwise(_KINDS[1]).alias("node_type"),
        F.col("node.id").alias("node_id"),
        F.col("component.id").alias("component_id"),
    )
