"""Links between the members of many groups, without making all pairs of a group.

Texts that share a rare feature form a group.  A group may hold a large share of
all texts, so its pairs are not made as rows:

1. Every member is compared with one leader of its group; of groups with the same
   members one is enough.
2. Of small groups that still hold several classes, the pairs of different classes
   and like sizes are made.  Most come from many groups at once, and count once.
3. Larger ones are cut into tiles: pairs of blocks of bounded length.  A task
   compares small sketches of a whole tile at once and returns only pairs of
   different classes that may be similar.

Sketches are long beside ids and sizes, so they are joined last, to pairs that sizes
do not rule out and to the members of large groups.

All pairs that the sketches leave over are checked exactly, so every pair of a
group is either checked, ruled out by its sketches, or inside one class already.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewise.operators.components import connected_components
from quotewise.session import materialize

#: Members of a tile's side.  Larger groups are also cut into bands of sizes, and
#: only neighbouring bands meet.
BLOCK_ROWS = 2_048
#: Members of a group whose pairs are made as rows, at most.
FEW_ROWS = 64

#: Pairs and sketch words that a task holds at once.
_PAIRS_AT_ONCE, _WORDS_AT_ONCE = 1 << 20, 1 << 23

#: Whether the texts of each pair may be similar, from their sizes and sketches, a
#: row of 64-bit words each.
MayLink = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray]

#: Added to bounds on ratios, so that rounding rules out no pair.
_ROUNDING = 1e-9

_PAIRS = "a BIGINT, b BIGINT"
_MEMBER = ["id", "class", "size", "bits"]


def _lengths(column: pa.Array) -> np.ndarray:
    return column.value_lengths().to_numpy()


def _folded(column: pa.Array, words: int) -> np.ndarray:
    """Sketches of one length.  A longer one is cut into parts of that length, and
    a bit of the result tells whether it is set in an odd number of them."""
    lengths = _lengths(column)
    out = np.empty((len(column), words), np.uint64)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        values = column.take(pa.array(rows)).flatten().to_numpy().view(np.uint64)
        out[rows] = np.bitwise_xor.reduce(values.reshape(len(rows), -1, words), axis=1)
    return out


def classes_of_groups(members: DataFrame, sketches: DataFrame, may_link: MayLink, linked: Callable[[DataFrame], DataFrame], band_ratio: float) -> DataFrame:
    """``node, component`` for every text with a link; ``component`` is the
    smallest id that its links lead to.

    ``members`` has ``key, id``, each once; ``sketches`` has ``id, size, bits``,
    where longer sketches have twice the length of shorter ones, or four times and
    so on, and those of texts that can be linked differ by one doubling at most.  ``linked`` keeps those of a table of pairs ``a, b`` that are similar.
    Texts whose sizes differ by more than the factor ``band_ratio`` are never
    linked.
    """
    # Most keys are held once, so both readers share one shuffle of plain rows.
    members = members.select("key", "id").repartition("key")
    company = members.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("key")
    crowded = materialize(members.join(company, "key"))
    groups = crowded.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("low"), F.max("id").alias("high"), F.bit_xor(F.xxhash64("id")).alias("all"))
    groups = groups.groupBy("n", "low", "high", "all").agg(F.min("key").alias("key"))
    grouped = materialize(crowded.join(groups.select("key", "n", F.expr("if(key % 2 = 0, low, high)").alias("leader")), "key"))
    stars = grouped.where("id != leader").select(F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b")).distinct()
    sizes = materialize(sketches.select("id", "size").distinct())
    links = materialize(linked(_sketched_pairs(stars, sizes, sketches, may_link, band_ratio)))
    classes = connected_components(links)

    placed = grouped.where("n > 2").join(classes.select(F.col("node").alias("id"), F.col("component").alias("class")), "id", "left")
    placed = placed.select("key", "id", "n", F.coalesce("class", "id").alias("class"))
    several = placed.groupBy("key").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high").select("key")
    band = F.when(F.col("n") > BLOCK_ROWS, F.floor(F.log("size") / float(np.log(band_ratio)))).otherwise(0).cast("int")
    mixed = materialize(placed.join(several, "key").join(sizes, "id").withColumn("band", band))
    few = _sketched_pairs(_pairs_of_few(mixed.where(F.col("n") <= FEW_ROWS), band_ratio), sizes, sketches, may_link, band_ratio)
    many = _tiled_pairs(mixed.where(F.col("n") > FEW_ROWS), sketches, may_link)
    more = materialize(linked(few.union(many).distinct()))
    return classes if more.isEmpty() else connected_components(links.union(more))


def _sketched_pairs(pairs: DataFrame, sizes: DataFrame, sketches: DataFrame, may_link: MayLink, band_ratio: float) -> DataFrame:
    """Those of ``pairs`` that may link, by their sizes and then by their sketches."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = np.minimum(_lengths(batch.column("bits_a")), _lengths(batch.column("bits_b")))
            for length in np.unique(words):
                part = batch.take(pa.array(np.flatnonzero(words == length)))
                sizes = (part.column(name).to_numpy() for name in ("size_a", "size_b"))
                wanted = may_link(*sizes, *(_folded(part.column(name), length) for name in ("bits_a", "bits_b")))
                yield part.select(["a", "b"]).filter(pa.array(wanted))

    for end in "ab":
        pairs = pairs.join(sizes.select(F.col("id").alias(end), F.col("size").alias(f"size_{end}")), end)
    pairs = materialize(pairs.where(F.greatest("size_a", "size_b") <= F.least("size_a", "size_b") * (band_ratio + _ROUNDING)))
    for end in "ab":
        pairs = pairs.join(sketches.select(F.col("id").alias(end), F.col("size").alias(f"size_{end}"), F.col("bits").alias(f"bits_{end}")), [end, f"size_{end}"])
    return pairs.mapInArrow(keep, _PAIRS)


def _pairs_of_few(members: DataFrame, band_ratio: float) -> DataFrame:
    """Pairs of different classes and like sizes within each small group."""

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for groups in _whole_runs(batches, "key"):
            keys, ids, classes, sizes = (groups.column(name).to_numpy() for name in ("key", "id", "class", "size"))
            for a, b in _tile_pairs(keys, np.full(len(keys), 2)):
                like = np.maximum(sizes[a], sizes[b]) <= np.minimum(sizes[a], sizes[b]) * (band_ratio + _ROUNDING)
                wanted = like & (classes[a] != classes[b])
                ends = ids[a[wanted]], ids[b[wanted]]
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(*ends)), pa.array(np.maximum(*ends))], ["a", "b"])

    rows = members.select("key", "id", "class", "size").repartition("key").sortWithinPartitions("key")
    return rows.mapInArrow(pair, _PAIRS).distinct()


def _tiled_pairs(mixed: DataFrame, sketches: DataFrame, may_link: MayLink) -> DataFrame:
    """Pairs of different classes in neighbouring bands of a group that may link."""
    parts = mixed.groupBy("key", "band").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("parts"))
    placed = mixed.join(parts, ["key", "band"]).withColumn("part", F.expr("pmod(xxhash64(id), parts)").cast("int")).drop("parts")
    blocks = parts.select("key", "band", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    others = blocks.select("key", F.col("band").alias("band_b"), F.col("part").alias("part_b"))
    near = (F.col("band_b") == F.col("band") + 1) | ((F.col("band_b") == F.col("band")) & (F.col("part_b") >= F.col("part")))
    tiles = blocks.join(others, "key").where(near).withColumn("tile", F.xxhash64("key", "band", "part", "band_b", "part_b"))
    same = (F.col("band") == F.col("band_b")) & (F.col("part") == F.col("part_b"))
    left = tiles.select("key", "band", "part", "tile", F.when(same, 2).otherwise(0).alias("side"))
    right = tiles.where(~same).select("key", F.col("band_b").alias("band"), F.col("part_b").alias("part"), "tile", F.lit(1).alias("side"))
    dealt = placed.join(left.union(right), ["key", "band", "part"]).join(sketches, ["id", "size"]).select("tile", "side", *_MEMBER)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles in _whole_runs(batches, "tile"):
            ids, classes, sizes = (tiles.column(name).to_numpy() for name in ("id", "class", "size"))
            lengths = _lengths(tiles.column("bits"))
            sketches: dict[int, tuple[np.ndarray, np.ndarray]] = {}
            for a, b in _tile_pairs(tiles.column("tile").to_numpy(), tiles.column("side").to_numpy()):
                apart = classes[a] != classes[b]
                a, b = a[apart], b[apart]
                shorter, longer = np.minimum(lengths[a], lengths[b]), np.maximum(lengths[a], lengths[b])
                for words in np.unique(shorter):
                    near = np.flatnonzero((shorter == words) & (longer <= 2 * words))
                    if words not in sketches:
                        rows = np.flatnonzero((lengths == words) | (lengths == 2 * words))
                        place = np.zeros(len(ids), np.int64)
                        place[rows] = np.arange(len(rows))
                        sketches[words] = place, _folded(tiles.column("bits").take(pa.array(rows)), words)
                    place, bits = sketches[words]
                    for part in np.array_split(near, 1 + len(near) * words // _WORDS_AT_ONCE):
                        one, two = a[part], b[part]
                        kept = may_link(sizes[one], sizes[two], bits[place[one]], bits[place[two]])
                        ends = ids[one[kept]], ids[two[kept]]
                        yield pa.RecordBatch.from_arrays([pa.array(np.minimum(*ends)), pa.array(np.maximum(*ends))], ["a", "b"])

    return dealt.repartition("tile").sortWithinPartitions("tile", "side").mapInArrow(compare, _PAIRS).distinct()


def _tile_pairs(tiles: np.ndarray, sides: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows to compare: those of a tile's left side (0) with its right side (1), or
    all of one block (2) with each other.  Rows are in order of tile and side."""
    ends = np.searchsorted(tiles, tiles, "right")
    rows = np.arange(len(tiles))
    rights = np.concatenate([[0], np.cumsum(sides == 1)])
    first = np.where(sides == 2, rows + 1, np.where(sides == 0, ends - (rights[ends] - rights[rows]), ends))
    count = ends - first
    done = np.concatenate([[0], np.cumsum(count)])
    start = 0
    while start < len(rows):
        stop = max(start + 1, int(np.searchsorted(done, done[start] + _PAIRS_AT_ONCE, "right")) - 1)
        n = count[start:stop]
        a = np.repeat(rows[start:stop], n)
        yield a, first[a] + np.arange(len(a)) - np.repeat(np.cumsum(n) - n, n)
        start = stop


def _whole_runs(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that do not split rows of equal ``column``, which
    follow each other."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        changes = np.flatnonzero(np.diff(batch.column(column).to_numpy()))
        if len(changes):
            cut = int(changes[-1]) + 1
            yield pa.concat_batches([*held, batch.slice(0, cut)])
            held = []
            batch = batch.slice(cut)
        held.append(batch)
    if held:
        yield pa.concat_batches(held)
