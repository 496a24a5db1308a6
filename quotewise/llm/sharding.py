"""Shards that each hold the corpus mixture, by stratified interleaving.

Rows are shuffled by a seeded hash inside their source and ranked there; rank
divided by the source's row count spreads every source evenly over (0, 1).
Sorting all rows by that fraction interleaves the sources in proportion, so
any cut of the order holds the mixture.  The cuts are at equal row counts:
shards differ by one row at most, and each source's share of a shard differs
from its share of the corpus by about one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewise.llm.running_totals import running_total, seeded_place
from quotewise.session import materialize


def interleaved_shards(documents: DataFrame, shards: int = 24, seed: int = 17) -> DataFrame:
    """One row per document: ``doc_id, source, size, text_crc32, shard, slot``.

    ``size`` is the text's UTF-8 bytes plus 8 for its header; a null text
    counts as empty.  ``slot`` runs from 0 inside each shard without gaps.  A
    null source is a source.  Copies of a text are rows like any other: this
    method balances rows and keeps no groups together.  Rows that repeat a
    doc_id each get their own slot.  An empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = materialize(
        documents.select(
            "doc_id",
            "source",
            (F.octet_length(text) + 8).cast("bigint").alias("size"),
            F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
            seeded_place(seed, "doc_id").alias("place"),
        )
    )
    count = rows.count()
    ranked = running_total(rows, ["source"], "place", ["doc_id"], F.lit(1), "rank", count)
    # Each source starts at a place of its own, so that many small ones spread.
    fraction = (F.col("rank") - seeded_place(seed, "source")) / F.col("rank_all")
    spread = materialize(ranked.withColumn("fraction", fraction).drop("rank", "rank_all"))
    ordered = running_total(spread, [], "fraction", ["source", "doc_id"], F.lit(1), "position", count)
    place = (F.col("position") - 1).cast("bigint")
    shard = F.expr(f"(position - 1) * {shards} div position_all").cast("int")
    first = F.expr(f"(shard * position_all + {shards - 1}) div {shards}")
    return ordered.withColumn("shard", shard).select(
        "doc_id", "source", "size", "text_crc32", "shard", (place - first).alias("slot")
    )
