"""Toxicity scores of documents, robust to disguised words.

Disguised words are read first (see :mod:`quotewise.llm.deobfuscation`).  The score is
a logistic model of which words occur: labelled documents give the words that
are more frequent in toxic ones, and an L1 penalty keeps those that explain the
labels best, so words that merely stand beside them, or in many copies of one
toxic text, drop out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewise.llm.deobfuscation import letter_model, restored_texts
from quotewise.llm.word_hashes import NO_LETTER, hashed_words, pieces
from quotewise.session import materialize

#: Labelled documents the classifier is fitted on, at most.
FITTED_DOCUMENTS = 20_000
#: Words that the classifier considers, at most, and the evidence each needs (G
#: statistic of its count in toxic documents).
CONSIDERED_WORDS = 2_000
LEAST_EVIDENCE = 10.0
PENALTY = 0.5


class ToxicityModel(NamedTuple):
    """``letters`` restores texts; the other fields score them."""

    letters: np.ndarray
    words: np.ndarray
    weights: np.ndarray
    intercept: float


def _distinct_words(texts: pa.Array, letters: list[float], read: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct word hashes with their rows, and the disguises found."""
    texts, changed = restored_texts(texts, letters, read)
    words = hashed_words(texts, NO_LETTER)
    order = np.lexsort((words.hash, words.row))
    row, word = words.row[order], words.hash[order].view(np.int64)
    first = (np.diff(row, prepend=-1) != 0) | (np.diff(word, prepend=0) != 0)
    return row[first], word[first], changed


def _fit(rows: np.ndarray, words: np.ndarray, toxic: np.ndarray, count: int, rounds: int = 300) -> tuple[np.ndarray, float]:
    """Logistic regression on word presence with an L1 penalty, by accelerated
    proximal steps."""
    per_row = np.bincount(rows, minlength=len(toxic)) + 1
    curve, curve_all = 0.25 * np.bincount(words, per_row[rows], count).clip(1), 0.25 * per_row.sum()
    share = toxic.mean().clip(1e-3, 1 - 1e-3)
    old = np.append(np.zeros(count), np.log(share / (1 - share)))
    ahead, speed = old.copy(), 1.0
    for _ in range(rounds):
        miss = 1 / (1 + np.exp(-(np.bincount(rows, ahead[words], len(toxic)) + ahead[-1]))) - toxic
        step = ahead[:-1] - np.bincount(words, miss[rows], count) / curve
        new = np.append(np.sign(step) * np.maximum(np.abs(step) - PENALTY / curve, 0), ahead[-1] - miss.sum() / curve_all)
        faster = (1 + np.sqrt(1 + 4 * speed**2)) / 2
        ahead, old, speed = new + (speed - 1) / faster * (new - old), new, faster
    return old[:-1], float(old[-1])


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from ``labels`` (``doc_id, toxic``), on at most FITTED_DOCUMENTS of
    them in hash order; the letter model comes from all ``documents``.

    Null labels and labels without a document are left out.  Without labels of
    both kinds every text gets the share of toxic labels, or 0.
    """
    letters = letter_model(documents.select(F.lower("text").alias("text")))
    known = letters.tolist()

    def words_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read: dict = {}
        for batch in batches:
            for piece in pieces(batch, "text"):
                rows, words, _ = _distinct_words(piece.column("text"), known, read)
                ends = np.searchsorted(rows, np.arange(len(piece) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), piece.column("toxic"), pa.ListArray.from_arrays(ends, pa.array(words))], ["doc_id", "toxic", "words"])

    chosen = labels.where("toxic IS NOT NULL").select("doc_id", F.col("toxic").cast("double").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(FITTED_DOCUMENTS)
    texts = documents.join(chosen, "doc_id").select(F.col("doc_id").cast("bigint").alias("doc_id"), "toxic", F.lower("text").alias("text"))
    read = materialize(texts.mapInArrow(words_of, "doc_id BIGINT, toxic DOUBLE, words ARRAY<BIGINT>"))

    n, toxic = read.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0.0))).first()
    nothing = np.empty(0, np.int64)
    if not 0 < toxic < n:
        share = toxic / n if n else 0.0
        return ToxicityModel(letters, nothing, np.empty(0), 20.0 if share == 1 else -20.0)
    occurs = read.select("doc_id", "toxic", F.explode("words").alias("word"))
    p, base = F.col("t") / F.col("n"), toxic / n
    evidence = 2 * (F.col("t") * F.log(p / base) + F.when(p < 1, (F.col("n") - F.col("t")) * F.log((1 - p) / (1 - base))).otherwise(0.0))
    considered = (
        occurs.groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("t"))
        .where(p > base)
        .select("word", evidence.alias("evidence"))
        .where(F.col("evidence") >= LEAST_EVIDENCE)
        .orderBy(F.desc("evidence"), "word")
        .limit(CONSIDERED_WORDS)
        .select("word")
    )
    found = occurs.join(considered, "word").select("doc_id", "word").toPandas()
    documents_read = read.select("doc_id", "toxic").orderBy("doc_id").toPandas()
    words, columns = np.unique(found["word"].to_numpy(np.int64), return_inverse=True)
    rows = np.searchsorted(documents_read["doc_id"], found["doc_id"])
    weights, intercept = _fit(rows, columns, documents_read["toxic"].to_numpy(), len(words))
    kept = np.abs(weights) > 1e-6
    return ToxicityModel(letters, words[kept], weights[kept], intercept)


def _scorer(model: ToxicityModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, read = model.letters.tolist(), {}
        for batch in batches:
            for piece in pieces(batch, "text"):
                rows, words, changed = _distinct_words(piece.column("text"), letters, read)
                total = np.full(len(piece), model.intercept)
                if len(model.words):
                    at = np.searchsorted(model.words, words).clip(max=len(model.words) - 1)
                    hit = model.words[at] == words
                    total += np.bincount(rows[hit], model.weights[at[hit]], len(piece))
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(1 / (1 + np.exp(-total))), pa.array(changed)], ["doc_id", "score", "n_restored"])

    return score


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score, n_restored``: the probability that a document is toxic,
    and how many different disguises were found in it.

    Null and empty texts get the score of a text without telling words.  Rows
    that repeat stay.  doc_id is an integer.  An empty table gives an empty
    result.
    """
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.lower("text").alias("text"))
    return texts.mapInArrow(_scorer(model), "doc_id BIGINT, score DOUBLE, n_restored BIGINT")


def without_toxic(documents: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """``documents`` without those that score ``threshold`` or more."""
    scores = score_toxicity(documents, fit_toxicity(documents, labels))
    return documents.join(scores.where(F.col("score") >= threshold).select("doc_id"), "doc_id", "left_anti").select(*documents.columns)
