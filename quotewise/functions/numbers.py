"""Strict conversion of number text.

Spark's casts accept more than a strict reader should ('1.5' to an integer
under legacy rules, 'NaN', '1d').  These helpers first check the text shape
with a regular expression, then cast with ``try_cast`` so an out-of-range
value becomes null instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def strict_long(text: Column) -> Column:
    """Integer text (surrounding spaces allowed) as BIGINT, else null."""
    t = F.trim(text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))


def strict_double(text: Column) -> Column:
    """Decimal or exponent number text as DOUBLE, else null."""
    t = F.trim(text)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))
