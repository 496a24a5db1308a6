"""Mixing sources to target weights by weighted fair queueing.

Each source is a queue of its documents in a seeded shuffle, started again
when it runs out.  A document's virtual finish time is the number of words its
source has sent by then, divided by the source's target.  Sorting everything
by finish time serves all sources at rates in proportion to their targets, and
the order is cut where the total budget is spent.

Where the cut falls needs no sort of all copies.  The targets add up to the
budget, so every copy that finishes by virtual time 1 fits.  Beyond that, each
source has at most one copy under way; those few are taken in finish order
while the budget lasts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotewise.llm.running_totals import running_total, seeded_place
from quotewise.session import materialize

WORD_BREAKS = " \t\n\u000b\u000c\r"


def word_count(text: str):
    """Number of words, which ASCII white space separates; null text: 0."""
    return F.coalesce(F.size(F.expr(rf"filter(split({text}, '[\\x20\\x09-\\x0D]+'), w -> w <> '')")), F.lit(0))


def source_targets(source_sizes: DataFrame, max_repeats: int = 3, weight_cycle: int = 3) -> DataFrame:
    """Add ``target`` to a table of ``source, source_size``.

    Sources in code-point order, null last, weigh 1, 2, ... ``weight_cycle``
    and again from 1.  They share the total size by weight; a source gets no
    more than ``max_repeats`` times its own size, and what that leaves over is
    shared again among the others.  The share per unit of weight at which the
    total is spent is the largest one found when sources are capped one by one
    in the order in which they reach their cap.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    caps = source_sizes.select(
        "source",
        "source_size",
        ((F.row_number().over(named) - 1) % weight_cycle + 1).alias("weight"),
        (F.col("source_size") * float(max_repeats)).alias("cap"),
    )
    full = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    share = (
        F.sum("source_size").over(Window.partitionBy())
        - F.coalesce(F.sum("cap").over(full.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    ) / F.sum("weight").over(full.rowsBetween(0, Window.unboundedFollowing))
    level = F.max("share").over(Window.partitionBy())
    return caps.withColumn("share", share).select(
        "source", "source_size", F.least(F.col("cap"), level * F.col("weight")).alias("target")
    )


def mix_sources(documents: DataFrame, max_repeats: int = 3, seed: int = 29) -> DataFrame:
    """How often the mixture takes each document, one row per document:
    ``doc_id, source, size, source_size, target, copies, taken, finish``.

    ``size`` is the number of words and ``taken`` is ``size * copies``.
    ``finish`` is the first copy's virtual finish time, the document's place in
    the mixture; the result is range-sorted by it.  Documents without words,
    null texts included, take no budget and are taken once.  A null source is
    a source.  The same seed and rows give the same result.  An empty table
    gives an empty result.
    """
    rows = materialize(
        documents.select("doc_id", "source", word_count("text").cast("bigint").alias("size"), seeded_place(seed, "doc_id").alias("place"))
    )
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), max_repeats)
    queued = running_total(rows, ["source"], "place", ["doc_id"], F.col("size"), "sent", rows.count())
    t = targets.select(F.col("source").alias("_source"), "source_size", "target")
    queued = queued.join(t, F.col("source").eqNullSafe(F.col("_source"))).drop("_source", "sent_all", "place")
    # The n-th copy finishes when its source has sent `sent + n * source_size`.
    whole = F.floor((F.col("target") - F.col("sent")) / F.col("source_size")) + 1
    whole = F.when(F.col("size") == 0, F.lit(1)).otherwise(F.least(F.greatest(whole, F.lit(0)), F.lit(max_repeats)))
    served = materialize(queued.withColumn("whole", whole.cast("int")))

    next_end = F.col("sent") + F.col("whole") * F.col("source_size")
    under_way = served.where(
        (F.col("size") > 0) & (F.col("whole") < max_repeats) & (next_end - F.col("size") < F.col("target")) & (next_end > F.col("target"))
    ).select(F.col("doc_id").alias("_doc_id"), F.col("source").alias("_source"), F.col("size").alias("_size"), (next_end / F.col("target")).alias("_end"))
    left = served.agg(F.sum("size") - F.sum(F.col("size") * F.col("whole"))).first()[0] or 0
    in_order = Window.orderBy("_end", "_doc_id")
    last = (
        under_way.withColumn("_spent", F.sum("_size").over(in_order.rowsBetween(Window.unboundedPreceding, -1)))
        .where(F.coalesce(F.col("_spent"), F.lit(0)) < left)
        .select("_doc_id", "_source", F.lit(1).alias("_last"))
    )
    copies = (F.col("whole") + F.coalesce(F.col("_last"), F.lit(0))).cast("int")
    return (
        served.join(last, (F.col("doc_id") == F.col("_doc_id")) & F.col("source").eqNullSafe(F.col("_source")), "left")
        .withColumn("copies", copies)
        .select(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            "copies",
            (F.col("size") * F.col("copies")).alias("taken"),
            F.coalesce(F.try_divide(F.col("sent"), F.col("target")), F.lit(0.0)).alias("finish"),
        )
        .orderBy("finish", "doc_id")
    )


def mixed_documents(documents: DataFrame, max_repeats: int = 3, seed: int = 29) -> DataFrame:
    """The mixture itself: each document as many times as it is taken, with
    the columns of ``documents``.  doc_id must be unique."""
    taken = mix_sources(documents, max_repeats, seed).select(F.col("doc_id").alias("_doc_id"), F.col("copies").alias("_copies"))
    repeated = documents.join(taken.where("_copies > 0"), F.col("doc_id") == F.col("_doc_id"))
    return repeated.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*[documents[c] for c in documents.columns])
