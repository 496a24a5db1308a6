"""Exact Jaccard join of documents on word n-grams.

A document is its set of distinct shingles, four words in a row.  Equal sets are
found by digest and take part once.  Shingles have one order for the whole corpus,
rare ones first: two sets that are similar enough then share one of the first few
shingles of both, so documents meet in groups by these alone.  Which shingles are
common comes from counts over all documents, kept for hashed cells so that their
size is fixed; any order gives the same links, a good one small groups.

Groups are compared in tiles of documents of neighbouring sizes.  A hashed bitmap,
longer for larger sets, holds for each bit whether an odd number of shingles falls
on it, so bits that differ count shingles that only one document has, and bound the
overlap from above.  Pairs that pass are decided by intersecting the sorted shingle arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewise.llm.group_links import classes_of_groups
from quotewise.llm.set_bitmaps import lists, may_overlap, parity_bitmaps
from quotewise.llm.word_hashes import hashed_words, mix, pieces
from quotewise.session import materialize

SHINGLE_WORDS = 4
#: Least share, in hundredths, of common shingles among those of either document.
PERCENT = 85
#: Cells of the shingle counts; a task reports a cell that it finds so much more
#: often than the average one.
CELLS, COMMON_TIMES, COMMON_LEAST = 1 << 22, 4, 8

_PLACES = mix(np.arange(1, SHINGLE_WORDS + 1, dtype=np.uint64)) | np.uint64(1)


class Shingles(NamedTuple):
    """Shingles of several texts: hash and row, in order of the rows."""

    hash: np.ndarray
    row: np.ndarray


def all_shingles(texts: pa.Array) -> Shingles:
    """Every place of a shingle.  A text of fewer words is one shingle of all its
    words; A-Z count as a-z."""
    words = hashed_words(pc.ascii_lower(texts))
    counts = words.counts()
    starts = np.cumsum(counts) - counts
    own = np.maximum(np.minimum(counts, 1), counts - SHINGLE_WORDS + 1)
    row = np.repeat(np.arange(words.rows), own)
    first = starts[row] + np.arange(len(row)) - np.repeat(np.cumsum(own) - own, own)
    end = (starts + counts)[row]
    padded = np.concatenate([words.hash, np.zeros(SHINGLE_WORDS, np.uint64)])
    sums = np.zeros(len(row), np.uint64)
    for k in range(SHINGLE_WORDS):
        sums += np.where(first + k < end, padded[first + k] * _PLACES[k], np.uint64(0))
    return Shingles(mix(sums), row)


def distinct_shingles(texts: pa.Array, level: np.ndarray | None = None) -> Shingles:
    """Each text's shingles once; by falling rarity as ``level`` has it for the
    hash's cell, or by hash."""
    hashes, row = all_shingles(texts)
    rarity = level[hashes % np.uint64(CELLS)] if level is not None else np.zeros(len(hashes), np.uint8)
    order = np.lexsort((hashes, rarity, row))
    hashes, row = hashes[order], row[order]
    new = np.ones(len(row), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    return Shingles(hashes[new], row[new])


def _common_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(CELLS, np.int64)
    for batch in batches:
        for piece in pieces(batch, "text"):
            counts += np.bincount((all_shingles(piece.column("text")).hash % np.uint64(CELLS)).astype(np.int64), minlength=CELLS)
    cells = np.flatnonzero(counts >= COMMON_LEAST + COMMON_TIMES * counts.mean())
    yield pa.RecordBatch.from_pydict({"cell": pa.array(cells, pa.int64()), "n": pa.array(counts[cells], pa.int64())})


def shingle_levels(texts: DataFrame) -> np.ndarray:
    """How common the shingles of each cell are, on a scale of doublings."""
    common = texts.select("text").mapInArrow(_common_cells, "cell BIGINT, n BIGINT").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    level = np.zeros(CELLS, np.uint8)
    level[common.column("cell").to_numpy()] = np.log2(common.column("n").to_numpy()).astype(np.uint8)
    return level


def _sketch(level: np.ndarray):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                found, rows = distinct_shingles(piece.column("text"), level), len(piece)
                size = np.bincount(found.row, minlength=rows)
                starts = np.cumsum(size) - size
                # Similar sets share more than the shingles after the first ones.
                needed = -(-size * PERCENT // 100)
                first = np.arange(len(found.row)) - starts[found.row] <= (size - needed)[found.row]
                keys = lists(found.hash[first], np.cumsum(np.bincount(found.row[first], minlength=rows)))
                digests = [np.concatenate([[0], np.cumsum(mix(found.hash ^ seed))]).astype(np.uint64) for seed in (np.uint64(1), np.uint64(2))]
                one, two = (pa.array((sums[starts + size] - sums[starts]).view(np.int64)) for sums in digests)
                columns = [piece.column("doc_id"), pa.array(size.astype(np.int64)), one, two, keys, parity_bitmaps(found.hash, found.row, size)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "size", "one", "two", "keys", "bits"])

    return sketch


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch, "text"):
            found = distinct_shingles(piece.column("text"))
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), lists(found.hash, np.cumsum(np.bincount(found.row, minlength=len(piece))))], ["id", "shingles"])


def _intersect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        linked = []
        for one, two in zip(batch.column("set_a"), batch.column("set_b")):
            a, b = one.values.to_numpy().view(np.uint64), two.values.to_numpy().view(np.uint64)
            common = len(np.intersect1d(a, b, assume_unique=True))
            linked.append(100 * common >= PERCENT * (len(a) + len(b) - common))
        yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def similar_documents(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``documents``.

    Two documents are linked when PERCENT or more of the shingles that either has
    are common to both.  ``component_id`` is the smallest doc_id that links lead
    to, the document's own when it has none.  Null texts and texts without words
    have no shingles and no links.  ``doc_id`` is an integer; rows that share one
    are one document, linked with whatever any of their texts is linked with.  An
    empty table gives an empty result.
    """
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    sketch = _sketch(shingle_levels(texts))
    sketched = materialize(texts.mapInArrow(sketch, "id BIGINT, size BIGINT, one BIGINT, two BIGINT, keys ARRAY<BIGINT>, bits ARRAY<BIGINT>"))
    # Stored tables have a known size: joins with small ones then need no shuffle of
    # sketches and texts.
    equal = materialize(sketched.where("size > 0").groupBy("size", "one", "two").agg(F.min("id").alias("first")))
    one_each = sketched.select("id", "keys").join(equal.select(F.col("first").alias("id")), "id", "left_semi")

    def linked(pairs: DataFrame) -> DataFrame:
        pairs = materialize(pairs)
        wanted = materialize(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
        sets = materialize(texts.join(wanted, "doc_id", "left_semi").mapInArrow(_sets, "id BIGINT, shingles ARRAY<BIGINT>"))
        for end in "ab":
            pairs = pairs.join(sets.select(F.col("id").alias(end), F.col("shingles").alias(f"set_{end}")), end)
        return pairs.mapInArrow(_intersect, "a BIGINT, b BIGINT")

    members = one_each.select(F.explode("keys").alias("key"), "id")
    classes = classes_of_groups(members, sketched.select("id", "size", "bits"), may_overlap(PERCENT / 100), linked, 100 / PERCENT)
    of_first = classes.select(F.col("node").alias("first"), F.col("component").alias("component"))
    named = equal.join(of_first, "first", "left").select("size", "one", "two", F.coalesce("component", "first").alias("component"))
    return sketched.join(named, ["size", "one", "two"], "left").select(
        F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
    )
