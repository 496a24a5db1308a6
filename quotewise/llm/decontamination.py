"""Benchmark passages in a corpus, also reworded, by latent semantic retrieval.

Words are hashed to a fixed number of terms, so the model's size is known.
Inverse document frequencies come from all passages of the corpus.  A
randomised SVD of the benchmark's TF-IDF passages gives a latent space: Spark
multiplies the passage matrix with a thin block of vectors, a few times over,
and only that block is made orthogonal on the driver.

Every document is then read once.  The latent vector of a window of text is the
sum of those of its words.  A window can only resemble a benchmark passage if
enough of its TF-IDF weight lies in the latent space at all, which rules out
nearly all windows before any passage is looked at.  Windows whose cosine with a
passage is high are candidates.  A latent space of fixed rank holds little of each
passage of a large benchmark, so places that share a few words in a row with a
passage are candidates as well, whatever their cosine.  The longest common subsequence of words
decides: alone if it covers most of the passage, or together with the passage's
last sentence, its answer, if it covers less.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewise.llm.word_hashes import Words, hashed_words, mix, pieces
from quotewise.session import materialize

TERMS = 1 << 16
RANK = 64
#: Words that windows start apart, and window lengths in such steps.
STEP = 8
WINDOWS = (1, 2, 4, 8)
#: Words in a row that make a place a candidate.  With a fifth of a longer
#: passage's words replaced, some four in a row are left.
RUN_WORDS = 4
#: Runs in more passages than this are passed over where a passage has others.
COMMON_RUN = 100
#: Benchmark passages that one reading of the corpus looks for.
PASSAGES_AT_ONCE = 20_000
#: Text searched in one go.  Each Python worker holds some thirty bytes for each of it,
#: and smaller pieces take no longer.
SEARCHED_BYTES = 1_000_000


class Passages(NamedTuple):
    """Benchmark passages: item, words and answer words as hashes."""

    items: list[int]
    words: list[np.ndarray]
    answers: list[np.ndarray]


def benchmark_passages(benchmark: DataFrame) -> Passages:
    """Items cut into passages of up to 64 words.  The benchmark is the query
    set and small beside the corpus.  Null texts and texts without words have
    no passage, and repeated ones count once."""
    longest = STEP * WINDOWS[-1]
    out, seen = Passages([], [], []), set()
    for item, text in benchmark.where("text IS NOT NULL").select("item_id", F.lower("text")).distinct().orderBy("item_id").toLocalIterator():
        words = hashed_words(pa.array([text])).hash
        answer = hashed_words(pa.array([re.split(r"(?<=[.!?])\s+|\n", text.strip())[-1]])).hash
        for at in range(0, len(words), longest):
            # The last passage reaches back if few words are left for it.
            part = words[at : at + longest] if at == 0 or len(words) - at >= STEP else words[-longest:]
            if (item, part.tobytes()) not in seen:
                seen.add((item, part.tobytes()))
                out.items.append(item)
                out.words.append(part)
                out.answers.append(answer if at + longest >= len(words) else part[-STEP:])
    return out


def _terms(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(TERMS - 1)).astype(np.int64)


def _passage_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many passages of 32 words each term occurs; term -1 counts the
    passages."""
    total = np.zeros(TERMS + 1, np.int64)
    for batch in batches:
        for piece in pieces(batch, "text", SEARCHED_BYTES):
            words = hashed_words(piece.column("text"))
            counts = words.counts()
            at = np.arange(len(words.hash)) - np.repeat(np.cumsum(counts) - counts, counts)
            passage = np.cumsum((at % 32 == 0)) - 1
            keys = np.sort(passage * TERMS + _terms(words.hash))
            total[:TERMS] += np.bincount(keys[np.diff(keys, prepend=-1) > 0] % TERMS, minlength=TERMS)
            total[TERMS] += passage[-1] + 1 if len(passage) else 0
    found = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(np.where(found == TERMS, -1, found)), pa.array(total[found])], ["term", "n"])


def inverse_frequencies(texts: DataFrame) -> np.ndarray:
    """The weight of each term, ln(passages / passages with the term) squared,
    from the whole corpus.  The square keeps common words from making unrelated
    windows alike.  TERMS numbers reach the driver, whatever the corpus size."""
    counts = texts.mapInArrow(_passage_terms, "term BIGINT, n BIGINT").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    seen = dict(zip(counts["term"], counts["n"], strict=True))
    total = seen.pop(-1, 0)
    out = np.full(TERMS, np.log1p(total) ** 2, np.float32)
    out[np.fromiter(seen.keys(), np.int64)] = np.log((total + 1) / np.fromiter(seen.values(), np.float64)) ** 2
    return out


def latent_space(benchmark: DataFrame, idf: np.ndarray, rank: int = RANK, rounds: int = 3, seed: int = 5) -> np.ndarray:
    """An orthonormal basis, TERMS x rank, of the space that the benchmark's
    TF-IDF passages fill best, by randomised subspace iteration."""
    texts = benchmark.where("text IS NOT NULL").select(F.lower("text").alias("text")).repartition(8)

    def multiplied(basis: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            out = np.zeros_like(basis)
            for batch in batches:
                words = hashed_words(batch.column("text"))
                terms = _terms(words.hash)
                weights = idf[terms]
                length = np.sqrt(np.bincount(words.row, weights**2, minlength=words.rows)).clip(1e-9)
                weights = (weights / length[words.row]).astype(np.float32)
                latent = np.zeros((words.rows, basis.shape[1]), np.float32)
                np.add.at(latent, words.row, basis[terms] * weights[:, None])
                np.add.at(out, terms, latent[words.row] * weights[:, None])
            used = np.flatnonzero(out.any(axis=1)).astype("<i4")
            yield pa.RecordBatch.from_arrays([pa.array([used.tobytes()]), pa.array([out[used].tobytes()])], ["terms", "vectors"])

        return multiply

    basis = np.random.default_rng(seed).standard_normal((TERMS, rank)).astype(np.float32)
    for _ in range(rounds):
        product = np.zeros_like(basis)
        for terms, vectors in texts.mapInArrow(multiplied(basis), "terms BINARY, vectors BINARY").toLocalIterator():
            product[np.frombuffer(terms, "<i4")] += np.frombuffer(vectors, np.float32).reshape(-1, rank)
        basis = np.linalg.qr(product)[0].astype(np.float32)
    return basis


def common_subsequence(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, a row of the table at a time
    as the bits of one number."""
    masks: dict[int, int] = {}
    for k, x in enumerate(a.tolist()):
        masks[x] = masks.get(x, 0) | 1 << k
    full = (1 << len(a)) - 1
    row = full
    for y in b.tolist():
        if y in masks:
            hit = row & masks[y]
            row = (row + hit | row - hit) & full
    return len(a) - row.bit_count()


def _contains(words: np.ndarray, part: np.ndarray) -> bool:
    if not 0 < len(part) <= len(words):
        return False
    return bool((np.lib.stride_tricks.sliding_window_view(words, len(part)) == part).all(axis=1).any())


def _runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each ``length`` words in a row."""
    full = max(0, len(hashes) - length + 1)
    out = np.zeros(full, np.uint64)
    for k in range(length):
        out = mix(out + hashes[k : k + full])
    return out


class Runs(NamedTuple):
    """Runs of one length, by hash, with their passages and places there."""

    length: int
    hash: np.ndarray
    passage: np.ndarray
    place: np.ndarray


def _passage_runs(passages: Passages) -> list[Runs]:
    lengths = np.array([min(RUN_WORDS, len(words)) for words in passages.words])
    out = []
    for length in np.unique(lengths[lengths > 0]).tolist():
        at = np.flatnonzero(lengths == length)
        runs = [_runs(passages.words[k], length) for k in at]
        sizes = [len(r) for r in runs]
        hashes, passage, place = np.concatenate(runs), np.repeat(at, sizes), np.concatenate([np.arange(n) for n in sizes])
        _, which, count = np.unique(hashes, return_inverse=True, return_counts=True)
        rare = count[which] <= COMMON_RUN
        kept = rare | (np.bincount(passage[rare], minlength=len(lengths)) == 0)[passage]
        order = np.flatnonzero(kept)[np.argsort(hashes[kept], kind="stable")]
        out.append(Runs(length, hashes[order], passage[order], place[order]))
    return out


def _sharing_runs(words: Words, runs: list[Runs], passages: Passages) -> Iterator[tuple[int, int, int, int]]:
    """Row, first and last word around a place that shares a run with a passage,
    and the passage."""
    ends = np.cumsum(words.counts())
    for length, hashes, passage, place in runs:
        keys = _runs(words.hash, length)
        low = np.searchsorted(hashes, keys)
        found = np.flatnonzero((hashes[low.clip(max=len(hashes) - 1)] == keys) & (words.row[: len(keys)] == words.row[length - 1 :]))
        low, count = low[found], np.searchsorted(hashes, keys[found], "right") - low[found]
        which = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        at = np.repeat(found, count)
        places = np.column_stack([words.row[at], passage[which], (at - place[which]) // STEP])
        for row, k, step in np.unique(places, axis=0).tolist():
            size = len(passages.words[k])
            begin = ends[row - 1] if row else 0
            yield row, max(begin, step * STEP - size // 2 - STEP), min(ends[row], step * STEP + size + size // 2 + 2 * STEP), k


def _cosine(a: np.ndarray, b: np.ndarray, idf: np.ndarray) -> float:
    """Cosine of the TF-IDF vectors of two passages."""
    x, y = (np.bincount(_terms(words), minlength=TERMS) * idf for words in (a, b))
    return float(x @ y / max(np.linalg.norm(x) * np.linalg.norm(y), 1e-9))


def _search(passages: Passages, idf: np.ndarray, basis: np.ndarray, cosine: float, covered: float, reworded: float) -> Callable:
    vectors = np.vstack([basis * idf[:, None], np.zeros((1, basis.shape[1]), np.float32)])
    queries, share, steps = [], [], []
    for words in passages.words:
        terms = _terms(words)
        latent, length = vectors[terms].sum(axis=0), np.sqrt((idf[terms] ** 2).sum()).clip(1e-9)
        inside = np.linalg.norm(latent) / length
        queries.append(latent / length / max(inside, 1e-9) ** 2)
        share.append(inside)
        steps.append(next(s for s in WINDOWS if s * STEP >= min(len(words), STEP * WINDOWS[-1])))
    queries, share, steps = np.array(queries, np.float32), np.array(share), np.array(steps)
    squares = np.append(idf**2, 0).astype(np.float32)
    runs = _passage_runs(passages)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text", SEARCHED_BYTES):
                words = hashed_words(piece.column("text"))
                if not len(words.hash):
                    continue
                found = {}
                for row, first, last, k, score in _candidates(words, vectors, squares, queries, share, steps, cosine):
                    near, passage = words.hash[first:last], passages.words[k]
                    lcs = common_subsequence(passage, near) / len(passage)
                    answer = lcs >= reworded and _contains(near, passages.answers[k])
                    if lcs >= covered or answer:
                        found[row, passages.items[k]] = max(found.get((row, passages.items[k]), (0.0, 0.0, False)), (lcs, float(score), answer))
                for row, first, last, k in _sharing_runs(words, runs, passages):
                    near, passage, key = words.hash[first:last], passages.words[k], (row, passages.items[k])
                    lcs = common_subsequence(passage, near) / len(passage)
                    if lcs < reworded or key in found and lcs <= found[key][0]:
                        continue
                    answer = _contains(near, passages.answers[k])
                    if lcs >= covered or answer:
                        found[key] = (lcs, _cosine(passage, near, idf), answer)
                if found:
                    rows, items = zip(*found, strict=True)
                    parts = [piece.column("doc_id").take(pa.array(rows)), pa.array(items, pa.int64())]
                    parts += [pa.array(values, kind) for values, kind in zip(zip(*found.values(), strict=True), (pa.float64(), pa.float64(), pa.bool_()), strict=True)]
                    yield pa.RecordBatch.from_arrays(parts, ["doc_id", "item_id", "covered", "cosine", "answer"])

    return search


def _candidates(words, vectors, squares, queries, share, steps, cosine) -> Iterator[tuple[int, int, int, int, float]]:
    """Row, first and last word around a window, passage, and cosine of each
    window that is close to a passage."""
    counts = words.counts()
    ends = np.cumsum(counts)
    begins = ends - counts
    blocks = -(-counts // STEP)
    row = np.repeat(np.arange(words.rows), blocks)
    start = begins[row] + STEP * (np.arange(len(row)) - np.repeat(np.cumsum(blocks) - blocks, blocks))
    # Steps at the end of a text are filled up with a term of no weight.
    terms = np.append(_terms(words.hash), np.full(STEP, TERMS))
    latent, weight, one = np.zeros((len(row), vectors.shape[1]), np.float32), np.zeros(len(row), np.float32), np.empty((len(row), vectors.shape[1]), np.float32)
    for k in range(STEP):
        term = np.where(start + k < ends[row], terms[start + k], TERMS)
        latent += np.take(vectors, term, axis=0, out=one, mode="clip")
        weight += squares[term]
    for length in WINDOWS:
        if length > 1:  # a window is two of half its length, if the second is in the same text
            half = length // 2
            same = row[half:] == row[:-half]
            latent[:-half][same], weight[:-half][same] = latent[:-half][same] + latent[half:][same], weight[:-half][same] + weight[half:][same]
        at = np.flatnonzero(steps == length)
        if not len(at):
            continue
        size = np.sqrt(weight).clip(1e-9)
        near = np.flatnonzero(np.sqrt(np.einsum("ij,ij->i", latent, latent)) >= cosine * share[at].min() * size)
        scores = latent[near] @ queries[at].T / size[near, None]
        for w, q in zip(*np.nonzero(scores >= cosine), strict=True):
            first, margin = start[near[w]], STEP * length // 2 + STEP
            text = row[near[w]]
            yield text, max(begins[text], first - margin), min(ends[text], first + STEP * length + margin), at[q], scores[w, q]


def find_leaks(documents: DataFrame, benchmark: DataFrame, cosine: float = 0.45, covered: float = 0.8, reworded: float = 0.6) -> DataFrame:
    """``doc_id, item_id, covered, cosine, answer`` for every document that
    holds a passage of a benchmark item.

    ``covered`` is the share of the passage's words found in order, and
    ``answer`` whether its last sentence stands there word for word.  Case and
    white space do not matter.  Null and empty texts on either side match
    nothing.  Ids are integers.  An empty table on either side gives an empty
    result.
    """
    passages = benchmark_passages(benchmark)
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.lower("text").alias("text"))
    schema = "doc_id BIGINT, item_id BIGINT, covered DOUBLE, cosine DOUBLE, answer BOOLEAN"
    if not passages.items:
        return documents.sparkSession.createDataFrame([], schema)
    idf = inverse_frequencies(texts.select("text"))
    basis = latent_space(benchmark, idf)
    found = []
    for at in range(0, len(passages.items), PASSAGES_AT_ONCE):
        part = Passages(*(p[at : at + PASSAGES_AT_ONCE] for p in passages))
        found.append(texts.mapInArrow(_search(part, idf, basis, cosine, covered, reworded), schema))
    return reduce(DataFrame.unionByName, found)


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that hold a benchmark passage."""
    # A stored table has a known size: while leaks are few, the join shuffles no texts.
    leaks = materialize(find_leaks(documents, benchmark).select("doc_id").distinct())
    return documents.join(leaks, "doc_id", "left_anti").select(*documents.columns)
