"""The shingle join against a comparison of all pairs, on made-up texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from quotewise.llm import group_links, shingle_join
from quotewise.llm.shingle_join import similar_documents

SCHEMA = "doc_id BIGINT, text STRING, size INT, id STRING, component_id STRING"


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set()


def by_comparing_all(texts):
    sets = {i: shingle_set(t) for i, t in texts.items()}
    component = {i: i for i in texts}

    def top(i):
        while component[i] != i:
            i = component[i]
        return i

    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                component[high] = low
    return sorted((i, len(sets[i]), top(i)) for i in texts)


def altered(draw, words, share):
    """Replace about so many of the words."""
    return [draw.choice("pqrstuvw") * draw.randint(1, 9) if draw.random() < share else w for w in words]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    fresh = lambda n: ["".join(draw.choices("abcdefghij", k=draw.randint(2, 6))) for _ in range(n)]
    passage = " ".join(fresh(60))
    found = [" ".join(fresh(draw.randint(1, 200))) + (" " + passage if k % 2 else "") for k in range(150)]
    # A crowd of texts whose similarities lie on both sides of the bound.
    crowd = fresh(120)
    found += [" ".join(altered(draw, crowd, draw.choice([0.005, 0.015, 0.03, 0.06]))) for _ in range(200)]
    found += [passage] * 20 + [passage.upper(), passage + "\n more", None, None, "", " \t ", "One two", "one  TWO", "one two three", "É è", "é è", "a " * 5000]
    draw.shuffle(found)
    return dict(enumerate(found))


@pytest.mark.parametrize("block", [2_048, 16])
def test_components_equal_those_of_all_pairs(spark, monkeypatch, texts, block):
    monkeypatch.setattr(group_links, "BLOCK_ROWS", block)
    monkeypatch.setattr(group_links, "FEW_ROWS", min(block // 4, group_links.FEW_ROWS))
    monkeypatch.setattr(shingle_join, "COMMON_LEAST", 4)
    rows = spark.createDataFrame([(i, t, 1, "x", "y") for i, t in texts.items()], SCHEMA)
    assert sorted(map(tuple, similar_documents(rows).collect())) == by_comparing_all(texts)


def test_repeated_rows_are_returned_and_nothing_gives_nothing(spark):
    rows = spark.createDataFrame([(4, "a b c d e", 1, "", "")] * 3 + [(2, "a b c d e", 1, "", "")], SCHEMA)
    assert sorted(map(tuple, similar_documents(rows).collect())) == [(2, 2, 2)] + [(4, 2, 2)] * 3
    assert similar_documents(rows.limit(0)).collect() == []


def test_sketches_are_compared_only_for_texts_of_like_sizes(spark):
    def like(size_a, size_b, bits_a, bits_b):
        assert (np.maximum(size_a, size_b) <= 1.25 * np.minimum(size_a, size_b)).all()
        return size_a > 0

    sketches = spark.createDataFrame([(k, 10 * 2 ** (k // 2), [k] * 8) for k in range(12)], "id BIGINT, size BIGINT, bits ARRAY<BIGINT>")
    members = spark.createDataFrame([(key, k) for key in (1, 2) for k in range(12)], "key BIGINT, id BIGINT")
    classes = group_links.classes_of_groups(members, sketches, like, lambda pairs: pairs, 1.25)
    assert sorted(map(tuple, classes.collect())) == [(k, k - k % 2) for k in range(12)]
