"""Token ids of a corpus in compressed shard files that can be searched.

Documents are range-sorted by doc_id, so shards follow each other in that
order.  A shard is one Parquet file with one row: the ids of its documents,
where each ends, and the token ids as a wavelet matrix.  Spark writes and reads
the files, so they can lie in any store that Spark reaches, and a task that is
lost leaves no part of a file behind.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Callable, Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quotewise.llm.wavelet import WaveletMatrix
from quotewise.llm.word_hashes import PIECE_BYTES, pieces

#: A shard is closed once it has this many ids.
SHARD_IDS = 2_000_000
#: Words whose ids a Python worker keeps; beyond it starts anew.  Most of the time goes
#: into words not seen before, so a long memory pays.  It outlives the task, beside
#: whatever the worker does next, so words lie in one Arrow array, some 30 bytes each.
KEPT_WORDS = 1_200_000
#: New words in a line, and those given to the tokenizer at once.
LINE_WORDS, ENCODED_AT_ONCE = 100, 20_000
#: Text encoded in one go; the fewer pieces, the fewer times a word is looked up.
ENCODED_BYTES = 4 * PIECE_BYTES

SHARD = "part INT, seq INT, n_tokens BIGINT, doc_ids BINARY, ends BINARY, planes ARRAY<BINARY>, ranks ARRAY<BINARY>"


class WordEncoder:
    """Encodes texts word by word, each distinct word once.

    That gives the ids of the whole text for tokenizers that split at white
    space and drop it, before anything else looks at neighbouring characters.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.bits = max(1, (self.tokenizer.get_vocab_size() - 1).bit_length())
        self._forget()

    def _forget(self) -> None:
        self.known = pa.array([], pa.large_string())
        self.ids, self.ends = array("H" if self.bits <= 16 else "I"), array("q", [0])

    def _learn(self, words: list[str]) -> None:
        """Encode new words as lines of many, which takes half the time of one by
        one; an id belongs to the word in which its characters lie."""
        lines = [words[k : k + LINE_WORDS] for k in range(0, len(words), LINE_WORDS)]
        for line, encoding in zip(lines, self.tokenizer.encode_batch([" ".join(line) for line in lines], add_special_tokens=False), strict=True):
            ends = np.cumsum(np.fromiter(map(len, line), np.int64, len(line)) + 1)
            places = np.fromiter(map(itemgetter(0), encoding.offsets), np.int64)
            self.ends.extend((len(self.ids) + np.searchsorted(places, ends)).tolist())
            self.ids.extend(encoding.ids)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text ends."""
        words = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
        coded = pc.dictionary_encode(pc.list_flatten(words))
        if len(self.known) > KEPT_WORDS:
            self._forget()
        numbers = np.full(len(coded.dictionary), -1)
        places = pc.index_in(self.known, coded.dictionary)
        numbers[places.drop_null().to_numpy()] = np.flatnonzero(places.is_valid())
        new = np.flatnonzero(numbers < 0)
        numbers[new] = np.arange(len(self.known), len(self.known) + len(new))
        for some in np.array_split(new, 1 + len(new) // ENCODED_AT_ONCE):
            self._learn(coded.dictionary.take(pa.array(some)).to_pylist())
        self.known = pa.concat_arrays([self.known, coded.dictionary.take(pa.array(new))])
        of_words = pa.LargeListArray.from_arrays(np.frombuffer(self.ends, np.int64), np.frombuffer(self.ids, self.ids.typecode))
        found = of_words.take(pa.array(numbers[coded.indices.to_numpy()]))
        per_text = pc.list_value_length(words).to_numpy()
        return found.values.to_numpy(), found.offsets.to_numpy()[np.cumsum(per_text)]


_ENCODERS: dict[str, WordEncoder] = {}


def _encoder(path: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]


def _shard_writer(path: str, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, seq = _encoder(path), TaskContext.get().partitionId(), 0
        docs, ends, ids, size = [], [], [], 0

        def shard() -> pa.RecordBatch:
            matrix = WaveletMatrix.build(np.concatenate(ids), encoder.bits)
            row = {
                "part": part,
                "seq": seq,
                "n_tokens": size,
                "doc_ids": np.concatenate(docs).astype("<i8").tobytes(),
                "ends": np.concatenate(ends).astype("<i8").tobytes(),
                "planes": [p.tobytes() for p in matrix.planes],
                "ranks": [r.tobytes() for r in matrix.ranks],
            }
            return pa.RecordBatch.from_pylist([row], _SHARD_SCHEMA)

        for batch in batches:
            for piece in pieces(batch, "text", ENCODED_BYTES):
                found, after = encoder.encode(piece.column("text"))
                found = np.insert(found, after, end_id)
                after = after + np.arange(1, len(after) + 1)
                docs.append(piece.column("doc_id").to_numpy(zero_copy_only=False))
                ends.append(after + size)
                ids.append(found)
                size += len(found)
                if size >= SHARD_IDS:
                    yield shard()
                    docs, ends, ids, size, seq = [], [], [], 0, seq + 1
        if size:
            yield shard()

    return write


_SHARD_SCHEMA = pa.schema(
    [("part", pa.int32()), ("seq", pa.int32()), ("n_tokens", pa.int64()), ("doc_ids", pa.binary()), ("ends", pa.binary()), ("planes", pa.list_(pa.binary())), ("ranks", pa.list_(pa.binary()))]
)


def write_token_shards(documents: DataFrame, path: str, tokenizer: str, end_id: int = 2) -> None:
    """Encode every text and write the shards to the folder ``path``.

    ``tokenizer`` is a tokenizers file that every executor can open, of the
    kind that :class:`WordEncoder` describes.  Each document's ids are followed
    by ``end_id``; a null or empty text has that id alone.  Documents that
    repeat a doc_id follow each other.  doc_id is an integer and not null.  An
    empty table writes no shard.
    """
    (
        documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(_shard_writer(tokenizer, end_id), SHARD)
        .write.option("maxRecordsPerFile", 1)
        .option("compression", "zstd")
        .parquet(path)
    )


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """The shards, each with ``start``, the number of ids before it."""
    shards = spark.read.schema(SHARD).parquet(path)
    order = Window.orderBy("part", "seq").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("part", "seq", F.coalesce(F.sum("n_tokens").over(order), F.lit(0)).alias("start"))
    return shards.join(starts, ["part", "seq"])


def _matrix(shard: dict) -> WaveletMatrix:
    return WaveletMatrix(shard["n_tokens"], [np.frombuffer(p, np.uint8) for p in shard["planes"]], [np.frombuffer(r, "<u4") for r in shard["ranks"]])


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, WaveletMatrix]]:
    for batch in batches:
        for k in range(len(batch)):
            shard = batch.slice(k, 1).to_pylist()[0]
            yield shard, _matrix(shard)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard, matrix in _shards(batches):
        ids = matrix.decode().astype("<u4")
        ends = np.frombuffer(shard["ends"], "<i8")
        starts = np.concatenate([[0], ends[:-1]])
        sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends, strict=True)]
        columns = [np.frombuffer(shard["doc_ids"], "<i8"), starts + shard["start"], ends - starts, np.array(sums, np.int64)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "start", "n_tokens", "ids_crc32"])


def stored_documents(shards: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document, from the ids
    that the shards hold."""
    return shards.mapInArrow(_documents, "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids_crc32 BIGINT")


def token_positions(shards: DataFrame, token: int) -> DataFrame:
    """``position`` of every occurrence of an id in the corpus, found through
    the bit planes without unpacking the ids."""

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, matrix in _shards(batches):
            yield pa.RecordBatch.from_arrays([pa.array(matrix.locate(token) + shard["start"])], ["position"])

    return shards.mapInArrow(locate, "position BIGINT")


def token_counts(shards: DataFrame, tokens: list[int]) -> DataFrame:
    """``token, n``: how often each of the given ids occurs in the corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, matrix in _shards(batches):
            yield pa.RecordBatch.from_arrays([pa.array(tokens, pa.int64()), pa.array([matrix.count(t) for t in tokens], pa.int64())], ["token", "n"])

    return shards.mapInArrow(count, "token BIGINT, n BIGINT").groupBy("token").agg(F.sum("n").alias("n"))
