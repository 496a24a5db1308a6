"""Running totals over an order that may be one huge group.

A window without partitions, or partitioned by a source that holds a third of
all rows, puts that many rows in one task.  Here the order is a number in
[0, 1) that spreads the rows evenly (a hash, a rank divided by its count), so
equal intervals of it are blocks of about equal size.  Totals of whole blocks
are summed first, a small table; then each block is summed inside on its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows a block should hold, and the most blocks there are.
BLOCK_ROWS = 1_000
MOST_BLOCKS = 1_000_000


def seeded_place(seed: int, *keys: str) -> Column:
    """A repeatable pseudo-random number in [0, 1) for a row's keys."""
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    return F.shiftrightunsigned(h, 11) / F.lit(float(1 << 53))


def running_total(
    rows: DataFrame,
    groups: Sequence[str],
    place: str,
    ties: Sequence[str],
    value: Column,
    name: str,
    row_count: int,
) -> DataFrame:
    """Add ``name``, the sum of ``value`` up to and including each row, and
    ``name_all``, the group's sum; both per group, ordered by ``place`` and
    then ``ties``.

    Null groups are a group.  Rows equal in order and ties get their totals in
    either order.  ``rows`` is read twice, so it should be a stored table.
    """
    blocks = max(1, min(MOST_BLOCKS, row_count // BLOCK_ROWS))
    block, block_sum = "_block", "_block_sum"
    placed = rows.withColumn("_value", value).withColumn(
        block, F.least(F.floor(F.col(place) * blocks), F.lit(blocks - 1)).cast("int")
    )
    sums = placed.groupBy(*groups, block).agg(F.sum("_value").alias(block_sum))
    earlier = Window.partitionBy(*groups).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(
        *[F.col(g).alias(f"_g_{g}") for g in groups],
        F.col(block).alias("_at"),
        F.coalesce(F.sum(block_sum).over(earlier), F.lit(0)).alias("_before"),
        F.sum(block_sum).over(Window.partitionBy(*groups)).alias(f"{name}_all"),
    )
    same = F.col(block) == F.col("_at")
    for g in groups:
        same = same & F.col(g).eqNullSafe(F.col(f"_g_{g}"))
    inside = Window.partitionBy(*groups, block).orderBy(place, *ties).rowsBetween(Window.unboundedPreceding, 0)
    return (
        placed.join(offsets, same)
        .withColumn(name, F.col("_before") + F.sum("_value").over(inside))
        .drop("_value", block, "_at", "_before", *[f"_g_{g}" for g in groups])
    )
