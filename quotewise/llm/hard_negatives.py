"""Hard negatives: vectors of another label that score nearly like a positive.

Training a retrieval model needs, for an anchor and a positive of its label, wrong
answers that are hard to tell from the positive but not so near that they may be
right.  Both searches, for positives and then for negatives in a window of scores
below each positive, go through one R-tree over all vectors.

Anchors may be a share of all vectors, so they are taken in blocks of bounded size;
a block is sent to all tasks, and its results are stored before the next one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotewise.llm.vector_tree import Searches, pack_tree, search_tree
from quotewise.llm.vectors import matrix, usable_vectors
from quotewise.session import materialize, new_work_dir

#: Entries count in whole steps of 1/256, so inner products are exact.
STEPS = 256
POSITIVES, NEGATIVES = 5, 10
#: A negative scores between these bases of the positive's score.
LEAST_PERCENT, MOST_PERCENT = 30, 90
BLOCK_ANCHORS = 8_192

RESULT = "anchor_id BIGINT, positive_id BIGINT, rank INT, negative_id BIGINT, positive_score BIGINT, negative_score BIGINT"


def _best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of each search over all tasks, with their ``rank``."""
    rank = F.row_number().over(Window.partitionBy("search").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, id_column: str = "vec_id", column: str = "embedding", label: str = "label") -> DataFrame:
    """One row per anchor, positive and negative, as RESULT says.

    Anchors are the rows where ``is_anchor`` holds.  The positives of an anchor are
    the POSITIVES other vectors of its label with the largest inner products, and a
    positive's negatives the NEGATIVES best ones of other labels between
    LEAST_PERCENT and MOST_PERCENT of the positive's score; fewer where there are
    no more.  Ties go to the smaller id.  A positive without a positive score has
    no negatives.

    Rows with a null id, label or entry, an infinite or NaN entry or a vector of
    another length take no part.  Rows of one id count once, the one with the
    largest label and vector.  An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    named = vectors.select(F.col(id_column).cast("bigint").alias("id"), F.col(label).cast("int").alias("label"), F.col(column).alias("entries"), is_anchor.alias("anchor"))
    usable = usable_vectors(named.where("id IS NOT NULL AND label IS NOT NULL"), "entries")
    whole = F.transform("entries", lambda x: F.floor(x.cast("double") * STEPS).cast("double"))
    one_each = usable.groupBy("id").agg(F.max(F.struct("label", "entries", "anchor")).alias("row")).select("id", "row.*")
    rows = materialize(one_each.withColumn("entries", whole).withColumn("place", F.rand(0)))
    tree = pack_tree(rows)
    blocks = -(-rows.where("anchor").count() // BLOCK_ANCHORS)
    folder = new_work_dir(spark, "hard-negatives")
    for k in range(blocks):
        anchors = rows.where("anchor").where(F.col("place").between(k / blocks, np.nextafter((k + 1) / blocks, 0)))
        _negatives_of(anchors, tree).write.parquet(f"{folder}/{k}")
    if not blocks:
        return spark.createDataFrame([], RESULT)
    return spark.read.schema(RESULT).parquet(*[f"{folder}/{k}" for k in range(blocks)])


def _negatives_of(anchors: DataFrame, tree: DataFrame) -> DataFrame:
    """Positives and their negatives for one block of anchors."""
    block = anchors.select("id", "label", "entries").toArrow().combine_chunks()
    query = matrix(block.column("entries").combine_chunks())
    ids, labels = (block.column(name).to_numpy() for name in ("id", "label"))
    anywhere = np.full(len(ids), np.inf)
    positives = _best(search_tree(tree, Searches(query, ids, labels, -anywhere, anywhere, True, POSITIVES)), POSITIVES)
    pairs = positives.select("search", "id", "score").toArrow()
    of, positive, score = (pairs.column(name).to_numpy() for name in ("search", "id", "score"))
    base = score.astype(np.float64)
    windows = Searches(query[of], ids[of], labels[of], LEAST_PERCENT * base, MOST_PERCENT * base, False, NEGATIVES)
    negatives = _best(search_tree(tree, windows), NEGATIVES)

    known = anchors.sparkSession.createDataFrame(pa.table({"search": np.arange(len(of)), "anchor_id": ids[of], "positive_id": positive, "positive_score": score}))
    return negatives.join(known, "search").select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
