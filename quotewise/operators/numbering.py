"""Row numbers within groups that do not gather a group in one task.

``row_number()`` over a window partitioned by a customer puts all of that
customer's rows in one task; a customer with a third of all requests would
make that task a third of the job.  Here the rows are range-partitioned on
the full ordering key (so a large group spreads over many partitions in
order) and written once with their place in that layout.  A group's rows in a
partition follow each other, so a row's number is its place, less the group's
first place there, plus the number of rows the same group has in earlier
partitions.  The per-(partition, group) places and counts are a small table:
at most one row per group and partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotewise.session import materialize

_PID = "_num_pid"
_PLACE = "_num_place"


def number_within_groups(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    name: str = "n",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = 1, 2, ... within each group in the given order.

    ``order`` must be a total order within a group for the numbers to be
    unique and repeatable (end it with a unique column).  An empty ``group``
    numbers the whole table.
    """
    group = list(group)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort_key = [F.col(g) for g in group] + list(order)
    # The partition index is part of the result's meaning, so the sorted
    # layout is written once; recomputing a lost partition cannot move rows.
    laid_out = materialize(
        df.repartitionByRange(n, *sort_key)
        .sortWithinPartitions(*sort_key)
        .withColumns({_PID: F.spark_partition_id(), _PLACE: F.monotonically_increasing_id()})
    )
    counts = laid_out.groupBy(_PID, *group).agg(F.count(F.lit(1)).alias("_num_count"), F.min(_PLACE).alias("_num_first"))
    before = Window.partitionBy(*group).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("_num_count").over(before), F.lit(0)) - F.col("_num_first") + 1
    o = counts.select(*[F.col(c).alias(f"_o_{c}") for c in [_PID, *group]], shift.alias("_num_shift"))
    if not group:
        o = F.broadcast(o)  # one row per partition
    cond = F.col(_PID) == F.col(f"_o_{_PID}")
    for g in group:
        cond = cond & F.col(g).eqNullSafe(F.col(f"_o_{g}"))
    return (
        laid_out.join(o, cond, "inner")
        .withColumn(name, (F.col(_PLACE) + F.col("_num_shift")).cast("bigint"))
        .drop(_PID, _PLACE, "_num_shift", *[f"_o_{c}" for c in [_PID, *group]])
    )
