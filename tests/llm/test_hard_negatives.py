"""Hard negatives against a search of all pairs, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotewise.llm import hard_negatives, vector_tree
from quotewise.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT, score STRING, rank INT"


def by_comparing_all(rows):
    """The same result from plain lists."""
    vectors = {i: ([int(np.floor(float(np.float32(x)) * 256)) for x in v], label) for i, v, label, *_ in rows}
    out = []
    for anchor, (a, label) in vectors.items():
        if anchor % 10:
            continue
        scores = sorted(((-sum(x * y for x, y in zip(a, v)), i, other) for i, (v, other) in vectors.items() if i != anchor))
        for low, positive, _ in [s for s in scores if s[2] == label][:5]:
            near = [(i, -s) for s, i, other in scores if other != label and 30 * -low <= 100 * -s <= 90 * -low][:10]
            out += [(anchor, positive, rank, i, -low, s) for rank, (i, s) in enumerate(near, 1)]
    return out


def made_up(seed, n, d, spread=1.0):
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(6, d)) * spread
    return [(k, (centres[k % 6] + draw.normal(size=d)).astype(np.float32).tolist(), int(draw.integers(0, 3)), "x", 1) for k in range(n)]


@pytest.mark.parametrize("d, spread", [(8, 0.0), (3, 4.0), (1, 1.0)])
def test_negatives_equal_those_of_all_pairs(spark, monkeypatch, d, spread):
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 16)
    rows = made_up(d, 700, d, spread)
    rows += [(1000 + k, rows[4][1], 1, "copy", 1) for k in range(300)]
    odd = [(2000, None, 1, "", 1), (2010, [0.5] * (d + 1), 1, "", 1), (2020, [None] * d, 1, "", 1), (2030, [0.1] * d, None, "", 1), (None, [0.1] * d, 1, "", 1)]
    out = mine_hard_negatives(spark.createDataFrame(rows + odd + rows[:20], SCHEMA), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, out.collect())) == sorted(by_comparing_all(rows))


def test_nothing_gives_nothing(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []


def test_far_boxes_stay_closed():
    """A search near one group of vectors opens only that group's leaves."""
    import pyarrow as pa

    groups = np.repeat(np.eye(4) * 1000, vector_tree.LEAF_ROWS, axis=0) + np.random.default_rng(0).integers(0, 9, (4 * vector_tree.LEAF_ROWS, 4))
    batch = pa.RecordBatch.from_pydict(
        {"id": range(len(groups)), "label": [0] * len(groups), "entries": list(groups), "leaf": pa.array(np.repeat(range(4), vector_tree.LEAF_ROWS), pa.int32())}
    )
    search = vector_tree.Searches(np.array([[1.0, 0, 0, 0]]), np.array([-1]), np.array([0]), np.array([-np.inf]), np.array([np.inf]), True, 3)
    found = vector_tree.Found(search)
    opened = []
    in_leaf = found._in_leaf
    found._in_leaf = lambda *args: opened.append(1) or in_leaf(*args)
    found.visit(batch)
    assert len(opened) == 1 and found.score.tolist() == np.sort(groups[:, 0])[::-1][:3].tolist()
