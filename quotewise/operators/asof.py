"""As-of join: for every point, the last event of its key at or before its time.

Points and events of a key are merged in order of time and the latest event is
carried forward.  A busy key would put all its rows in one task, so time is cut into
blocks: the last event of every block is a small table, from which each block learns
what came before it, and the blocks are then merged on their own.  No point is paired
with more than one event.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_DAYS = 7

_EVENT, _POINT, _TIME, _BLOCK = "_asof_event", "_asof_point", "_asof_time", "_asof_block"


def _block(time: Column, days: int) -> Column:
    return F.floor(F.unix_micros(time) / F.lit(days * 86_400_000_000))


def last_event(
    points: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    point_time: str,
    event_time: str,
    order: Sequence[str],
    block_days: int = BLOCK_DAYS,
) -> DataFrame:
    """``points`` with the columns ``event_time`` and ``order`` of the last event.

    An event counts from its own instant on.  Of events at the same time the one
    with the largest ``order`` columns, compared in turn, is last.  The columns are
    null for a point without an earlier event, and for null keys or times.
    """
    keys = list(keys)
    complete = events.dropna(subset=[*keys, event_time])
    happened = complete.select(*keys, F.struct(event_time, *order).alias(_EVENT), _block(F.col(event_time), block_days).alias(_BLOCK))
    asked = points.select(*keys, F.struct("*").alias(_POINT), F.col(point_time).alias(_TIME), _block(F.col(point_time), block_days).alias(_BLOCK))

    last_in_block = happened.groupBy(*keys, _BLOCK).agg(F.max(_EVENT).alias(_EVENT))
    blocks = last_in_block.unionByName(asked.select(*keys, _BLOCK).distinct(), allowMissingColumns=True).groupBy(*keys, _BLOCK).agg(F.max(_EVENT).alias(_EVENT))
    earlier = Window.partitionBy(*keys).orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select(*keys, _BLOCK, F.max(_EVENT).over(earlier).alias(_EVENT)).where(F.col(_EVENT).isNotNull())

    known = happened.unionByName(carried).withColumn(_TIME, F.col(f"{_EVENT}.{event_time}"))
    merged = known.unionByName(asked, allowMissingColumns=True)
    so_far = Window.partitionBy(*keys, _BLOCK).orderBy(F.col(_TIME), F.col(_POINT).isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    found = merged.withColumn(_EVENT, F.max(_EVENT).over(so_far)).where(F.col(_POINT).isNotNull())
    return found.select(f"{_POINT}.*", *[F.col(f"{_EVENT}.{name}").alias(name) for name in (event_time, *order)])
