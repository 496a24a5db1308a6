"""An R-tree over embeddings, packed by sort-tile-recursive, and its search.

Spark cuts the vectors into slabs by their first entry and sorts each slab by the
second, so that neighbours in the table lie near each other.  Tasks then tile each
run of rows by the next entries in turn, down to leaves of LEAF_ROWS vectors.  The
tree is a stored table in leaf order: a batch of it is a node, its leaves are the
node's children, and the smallest box around a leaf or a batch follows from its
vectors.

For a query vector a box bounds the inner product with everything inside it: each
entry adds the query's entry times the box's lower or upper side.  A search takes
the most promising leaf of each query first and stops at the first whose upper
bound lies strictly below the worst of the wanted number found so far.  Boxes that
lie outside the query's window of scores are never opened.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewise.llm.vectors import matrix
from quotewise.session import materialize

LEAF_ROWS = 256
#: Rows that a task tiles at once, and a slab's length in such runs of rows.
RUN_ROWS = 8_192
MOST_SLABS = 1_000
#: Products up to this size are exact in doubles, a hundred times them too.
_EXACT = 2.0**46


def tile(vectors: np.ndarray, rows: np.ndarray, entry: int = 0) -> list[np.ndarray]:
    """``rows`` in leaves: sorted by one entry, cut, and so on with the next."""
    if len(rows) <= LEAF_ROWS:
        return [rows]
    left = max(1, vectors.shape[1] - entry)
    cuts = max(2, round((len(rows) / LEAF_ROWS) ** (1 / left)))
    order = rows[np.argsort(vectors[rows, entry % vectors.shape[1]], kind="stable")]
    return [leaf for slab in np.array_split(order, cuts) for leaf in tile(vectors, slab, entry + 1)]


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), RUN_ROWS):
            run = batch.slice(start, RUN_ROWS)
            leaves = tile(matrix(run.column("entries")), np.arange(len(run)))
            packed = run.take(pa.array(np.concatenate(leaves)))
            numbers = np.repeat(np.arange(len(leaves), dtype=np.int32), [len(leaf) for leaf in leaves])
            yield pa.RecordBatch.from_arrays([*packed.columns, pa.array(numbers)], [*packed.schema.names, "leaf"])


def pack_tree(vectors: DataFrame) -> DataFrame:
    """The stored tree over ``id, label, entries``; all vectors of one length."""
    first, second = F.get("entries", F.lit(0)), F.get("entries", F.lit(1))
    slabs = min(MOST_SLABS, max(1, round((vectors.count() / RUN_ROWS) ** 0.5)))
    cuts = vectors.agg(F.percentile_approx(first, [k / slabs for k in range(1, slabs)] or [0.5], 10 * MOST_SLABS)).first()[0]
    slab = F.size(F.filter(F.lit(cuts or [0.0]), lambda cut: cut < first))
    order = ["slab", "second", "id"]
    near = vectors.withColumn("slab", slab).withColumn("second", second).repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(near.select("id", "label", "entries").mapInArrow(_pack, "id BIGINT, label INT, entries ARRAY<DOUBLE>, leaf INT"))


class Searches(NamedTuple):
    """One search a row: the ``k`` vectors of largest inner product with ``query``,
    ties by smaller id, whose label is the same (or another) and whose product lies
    in a window: ``low <= 100 * product <= high``.  Vectors of the search's own id
    are never found."""

    query: np.ndarray
    id: np.ndarray
    label: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same_label: bool
    k: int


class Found:
    """The best vectors so far of each search, over all batches of a task."""

    def __init__(self, searches: Searches) -> None:
        self.searches = searches
        self.search = np.empty(0, np.int64)
        self.id = np.empty(0, np.int64)
        self.score = np.empty(0)
        self.worst = np.full(len(searches.id), -np.inf)

    def add(self, search: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        search, ids, scores = np.concatenate([self.search, search]), np.concatenate([self.id, ids]), np.concatenate([self.score, scores])
        order = np.lexsort((ids, -scores, search))
        search, ids, scores = search[order], ids[order], scores[order]
        place = np.arange(len(search)) - np.searchsorted(search, search)
        kept = place < self.searches.k
        self.search, self.id, self.score = search[kept], ids[kept], scores[kept]
        full = place == self.searches.k - 1
        self.worst[search[full]] = scores[full]

    def visit(self, batch: pa.RecordBatch) -> None:
        """Search one node of the tree, best leaves first."""
        s, vectors = self.searches, matrix(batch.column("entries"))
        ids, labels = batch.column("id").to_numpy(), batch.column("label").to_numpy()
        query = s.query
        if np.abs(vectors).max() * np.abs(query).max(initial=0) * vectors.shape[1] > _EXACT:
            vectors, query = (np.vectorize(int, otypes=[object])(part) for part in (vectors, query))
        starts = np.flatnonzero(np.diff(batch.column("leaf").to_numpy(), prepend=-1))
        ends = np.append(starts[1:], len(batch))
        low, high = np.minimum.reduceat(vectors, starts), np.maximum.reduceat(vectors, starts)
        up, down = np.maximum(query, 0), np.minimum(query, 0)
        above = (up @ high.T + down @ low.T).astype(np.float64)
        below = (up @ low.T + down @ high.T).astype(np.float64)
        above[(100 * above < s.low[:, None]) | (100 * below > s.high[:, None])] = -np.inf
        order = np.argsort(-above, axis=1, kind="stable")
        going = np.arange(len(s.id))
        for step in range(len(starts)):
            leaf = order[going, step]
            bound = above[going, leaf]
            open_ = (bound > -np.inf) & (bound >= self.worst[going])
            going, leaf = going[open_], leaf[open_]
            if not len(going):
                return
            hits = [self._in_leaf(going[leaf == at], query, vectors[starts[at] : ends[at]], ids[starts[at] : ends[at]], labels[starts[at] : ends[at]]) for at in np.unique(leaf)]
            self.add(*(np.concatenate(part) for part in zip(*hits)))

    def _in_leaf(self, rows: np.ndarray, query: np.ndarray, vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, ...]:
        s = self.searches
        scores = query[rows] @ vectors.T
        wanted = (scores >= self.worst[rows][:, None]) & ((labels == s.label[rows][:, None]) == s.same_label) & (ids != s.id[rows][:, None])
        wanted &= (100 * scores >= s.low[rows][:, None]) & (100 * scores <= s.high[rows][:, None])
        if np.count_nonzero(wanted) > 2 * s.k * len(rows) and s.k < len(ids):
            held = np.where(wanted, scores, -np.inf)
            wanted &= held >= np.partition(held, -s.k, axis=1)[:, [-s.k]]
        at, which = np.nonzero(wanted)
        return rows[at], ids[which], scores[at, which]


def search_tree(tree: DataFrame, searches: Searches) -> DataFrame:
    """``search, id, score`` of the best vectors, at most ``k`` a search and task;
    ``search`` is the row in ``searches``, which go to every task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Found(searches)
        for batch in batches:
            if len(batch) and len(searches.id):
                found.visit(batch)
        scores = pa.array([int(score) for score in found.score], pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(found.search), pa.array(found.id), scores], ["search", "id", "score"])

    return tree.mapInArrow(run, "search BIGINT, id BIGINT, score BIGINT")
