"""Near-duplicate classes of documents by ProbMinHash, banding and checking.

Exact copies are found by digest and take part once.  Every other text becomes a set
of distinct shingles, five words in a row, each weighted by the length of its text:
a run of short words or numbers says less than one of long words.  A signature has
one place for each slot.  Shingles arrive at random slots as Poisson processes, at a
rate of their weight, and a slot keeps the first to arrive.  A shingle stops once it
is later than the latest slot of its text, which is early for long texts.

Two texts agree in a slot with their probability Jaccard similarity.  As a shingle
weighs the same in every text, this is the weight of the common shingles over that of
all shingles of either text, and links are checked by just that.

Texts that agree in a whole band of slots form a group, whose pairs are compared by
bitmaps and then exactly, as ``group_links`` says.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewise.llm.group_links import classes_of_groups
from quotewise.llm.set_bitmaps import lists, may_overlap, parity_bitmaps
from quotewise.llm.word_hashes import Words, hashed_words, mix, pieces
from quotewise.session import materialize

SHINGLE_WORDS = 5
#: A shingle weighs one for each such number of bytes that its words begin.
WEIGHT_BYTES = 16
#: A pair at a similarity of 0.8 shares a band with probability 0.99999.
BANDS, BAND_SLOTS = 30, 5
SLOTS = BANDS * BAND_SLOTS

_STEP = np.uint64(0x9E3779B97F4A7C15)
_PLACES = mix(np.arange(1, SHINGLE_WORDS + 1, dtype=np.uint64)) | np.uint64(1)
_SLOT_PLACES = mix(np.arange(1, BAND_SLOTS + 1, dtype=np.uint64)) | np.uint64(1)


class Shingles(NamedTuple):
    """Distinct shingles of several texts, by row and then hash."""

    hash: np.ndarray
    row: np.ndarray
    weight: np.ndarray

    def total(self, rows: int) -> np.ndarray:
        """Weight of each text."""
        return np.bincount(self.row, self.weight, rows).astype(np.int64)


def weighted_shingles(words: Words) -> Shingles:
    """A text of fewer than five words is one shingle; one without words has none."""
    counts = words.counts()
    starts = np.cumsum(counts) - counts
    own = np.maximum(np.minimum(counts, 1), counts - SHINGLE_WORDS + 1)
    row = np.repeat(np.arange(words.rows), own)
    first = starts[row] + np.arange(len(row)) - np.repeat(np.cumsum(own) - own, own)
    end = np.minimum(first + SHINGLE_WORDS, (starts + counts)[row])
    hashes, padded = np.zeros(len(row), np.uint64), np.concatenate([words.hash, np.zeros(SHINGLE_WORDS, np.uint64)])
    for k in range(SHINGLE_WORDS):
        hashes += np.where(first + k < end, padded[first + k] * _PLACES[k], np.uint64(0))
    done = np.concatenate([[0], np.cumsum(words.length)])
    weight = -(-(done[end] - done[first]) // WEIGHT_BYTES)
    hashes = mix(hashes)
    order = np.lexsort((hashes, row))
    hashes, row, weight = hashes[order], row[order], weight[order]
    new = np.ones(len(row), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    return Shingles(hashes[new], row[new], weight[new])


def signatures(shingles: Shingles, texts: int) -> np.ndarray:
    """A row of SLOTS hashes per text; zeros for a text without words."""
    first = np.full(texts * SLOTS, np.inf)
    kept = np.zeros(texts * SLOTS, np.uint64)
    ids, rows, rate = shingles.hash, shingles.row, shingles.weight
    state, time = mix(ids + _STEP), np.zeros(len(ids))
    while len(rows):
        state = state + _STEP
        draw = mix(state)
        time = time - np.log(((draw >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)) / rate
        slot = rows * SLOTS + (mix(draw) % np.uint64(SLOTS)).astype(np.int64)
        np.minimum.at(first, slot, time)
        won = first[slot] == time
        kept[slot[won]] = ids[won]
        latest = first.reshape(-1, SLOTS).max(axis=1)
        going = time < latest[rows]
        rows, ids, rate, state, time = rows[going], ids[going], rate[going], state[going], time[going]
    return kept.reshape(-1, SLOTS)


def _parts(shingles: Shingles) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of as many elements as each shingle weighs."""
    ends = np.cumsum(shingles.weight)
    part = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - shingles.weight, shingles.weight)
    return np.repeat(shingles.hash, shingles.weight) + part.astype(np.uint64) * _STEP, np.repeat(shingles.row, shingles.weight)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    bands = np.arange(BANDS, dtype=np.uint64) * _STEP
    for batch in batches:
        for piece in pieces(batch, "text"):
            rows = len(piece)
            shingles = weighted_shingles(hashed_words(piece.column("text")))
            size = shingles.total(rows)
            slots = mix(signatures(shingles, rows)).reshape(-1, BANDS, BAND_SLOTS)
            keys = mix((slots * _SLOT_PLACES).sum(axis=2, dtype=np.uint64) + bands)
            bits = parity_bitmaps(*_parts(shingles), size)
            columns = [piece.column("id"), piece.column("digest"), pa.array(size), lists(keys[size > 0].ravel(), np.cumsum(np.where(size > 0, BANDS, 0))), bits]
            yield pa.RecordBatch.from_arrays(columns, ["id", "digest", "size", "keys", "bits"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch, "text"):
            found = weighted_shingles(hashed_words(piece.column("text")))
            ends = np.cumsum(np.bincount(found.row, minlength=len(piece)))
            yield pa.RecordBatch.from_arrays([piece.column("id"), lists(found.hash, ends), lists(found.weight, ends)], ["id", "shingles", "weights"])


def _similar(similarity: float):
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for columns in zip(*(batch.column(name) for name in ("shingles_a", "weights_a", "shingles_b", "weights_b"))):
                a, of_a, b, of_b = (column.values.to_numpy() for column in columns)
                _, common, _ = np.intersect1d(a, b, assume_unique=True, return_indices=True)
                both = of_a[common].sum()
                linked.append(both >= similarity * (of_a.sum() + of_b.sum() - both))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return check


def near_duplicate_classes(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``doc_id, class_id`` for every document.

    Documents of a class are linked, directly or through others, by texts whose
    common shingles have ``similarity`` or more of the weight of all their shingles,
    case aside.  ``class_id`` is the smallest doc_id of the class, the document
    itself when it is alone.  Null texts and texts without words are alone.
    ``doc_id`` is an integer; rows that share one are one document.  An empty table
    gives an empty result.
    """
    texts = documents.select(F.col("doc_id").cast("bigint").alias("id"), F.lower("text").alias("text"))
    schema = "id BIGINT, digest STRING, size BIGINT, keys ARRAY<BIGINT>, bits ARRAY<BIGINT>"
    sketched = materialize(texts.select("id", F.md5("text").alias("digest"), "text").mapInArrow(_sketch, schema))
    # Stored tables have a known size: joins with small ones then need no shuffle of
    # sketches and texts.
    copies = materialize(sketched.where("size > 0").groupBy("digest").agg(F.min("id").alias("first")))
    one_each = materialize(sketched.join(copies.select(F.col("first").alias("id")), "id", "left_semi").drop("digest"))

    def linked(pairs: DataFrame) -> DataFrame:
        pairs = materialize(pairs)
        wanted = materialize(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())
        sets = materialize(texts.join(wanted, "id", "left_semi").mapInArrow(_sets, "id BIGINT, shingles ARRAY<BIGINT>, weights ARRAY<BIGINT>"))
        for end in "ab":
            pairs = pairs.join(sets.select(F.col("id").alias(end), F.col("shingles").alias(f"shingles_{end}"), F.col("weights").alias(f"weights_{end}")), end)
        return pairs.mapInArrow(_similar(similarity), "a BIGINT, b BIGINT")

    members = one_each.select(F.explode("keys").alias("key"), "id")
    classes = classes_of_groups(members, one_each.select("id", "size", "bits"), may_overlap(similarity), linked, 1 / similarity)
    named = copies.join(classes.select(F.col("node").alias("first"), F.col("component").alias("class_id")), "first", "left")
    return sketched.join(named, "digest", "left").select(F.col("id").alias("doc_id"), F.coalesce("class_id", "first", "id").alias("class_id"))


def first_of_each_class(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``documents`` without those that have a near duplicate of smaller id."""
    classes = near_duplicate_classes(documents, similarity)
    return documents.join(classes.where("doc_id = class_id").select("doc_id"), "doc_id", "left_semi").select(*documents.columns)
