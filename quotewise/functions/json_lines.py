"""Telling whether a line is one JSON object and nothing else."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_one_object(line: Column, options: dict[str, str]) -> Column:
    """True when the line is exactly one JSON object, under reader ``options``.

    The JSON reader stops after the first value, so what follows it has to be
    looked for.  The line is decoded as the only value of an object and as the
    only element of an array: more text spoils at least one of the two.
    """
    corrupt = options["columnNameOfCorruptRecord"]
    held = F.from_json(F.concat(F.lit('{"w":'), line, F.lit("}")), f"w STRING, {corrupt} STRING", options)
    listed = F.from_json(F.concat(F.lit("["), line, F.lit("]")), "ARRAY<STRING>", options)
    alone = held["w"].isNotNull() & held[corrupt].isNull() & (F.size(listed) == 1)
    return F.coalesce(alone & F.trim(line, F.lit(" \t\r\n")).startswith("{"), F.lit(False))
