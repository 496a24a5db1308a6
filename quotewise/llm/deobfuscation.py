"""Finding the words behind disguises that are meant to get past a filter.

A disguised word can have look-alikes in place of letters, letters held down
and separators between its letters.  Every word with such a trace is read in all
the ways it allows, and the readings are added to the text, which itself stays:
so neither a disguise nor an ordinary word that looks like one hides a word.

Where the words in a row of single letters begin and end is open, and a few words
have too many readings.  These are read as the output of a noisy channel: the
Viterbi path through the lattice of readings, under a model of which letters
follow which, is the restored text.
"""

from __future__ import annotations

import itertools
import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewise.llm.word_hashes import pieces

#: Letters that a character can stand for besides itself.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t",
}
SEPARATORS = " ._*-"

#: Symbols of the model: 0 between words, 1 to 26 for a to z, 27 for others.
SYMBOLS = 28
_CODES = np.full(256, 27, np.int64)
_CODES[:128] = 0
_CODES[97:123] = np.arange(1, 27)

#: Costs in nats: a look-alike, a letter held down, a break at a separator.
CHANGED, HELD, BREAK = 1.0, 2.0, 3.0
#: Readings kept at a step, one per last three letters.
READINGS = 32

#: Ways to read a word that are tried; with more, only the likeliest is.
MOST_READINGS = 64
#: Words whose readings a task keeps at hand.
KNOWN_WORDS = 200_000

_MARKS = "".join(LOOKALIKES)
_MARK = re.escape(_MARKS)
#: Marks that also stand beside words as punctuation.
_BESIDE = "@!|"
_TWICE = "|".join(2 * chr(c) for c in range(97, 123))
_TRACE = rf"[{_MARK}].*[a-z]|[a-z].*[{_MARK}]|{_TWICE}"
_BETWEEN_WORDS = rf"[^\p{{L}}\p{{N}}{_MARK}]+"
_SPACED_TRACE = rf"(?:^|[^\p{{L}}\p{{N}}])[a-z{_MARK}](?:[ ._*-][a-z{_MARK}]){{2}}(?:[^\p{{L}}\p{{N}}]|$)"
_SPACED = re.compile(rf"(?<![^\W_])[a-z{_MARK}](?:[ ._*-][a-z{_MARK}]){{2,}}(?![^\W_])")
_LETTER = re.compile("[a-z]")
_HELD = re.compile(r"(.)\1\1+")
_RUNS = re.compile(r"(.)\1?", re.S)


def _letter_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(SYMBOLS**4, np.int64)
    for batch in batches:
        for piece in pieces(batch, "text"):
            text = "  ".join(t for t in piece.column("text").to_pylist() if t)
            codes = _CODES[np.frombuffer(f"   {text}   ".encode(), np.uint8)]
            counts += np.bincount(((codes[:-3] * SYMBOLS + codes[1:-2]) * SYMBOLS + codes[2:-1]) * SYMBOLS + codes[3:], minlength=SYMBOLS**4)
    found = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["letters", "n"])


def letter_model(texts: DataFrame) -> np.ndarray:
    """Log probability of a symbol after three others, from every text of the
    corpus.  Rare contexts lean on shorter ones.  Its size is fixed."""
    rows = texts.mapInArrow(_letter_counts, "letters BIGINT, n BIGINT").groupBy("letters").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(SYMBOLS**4)
    counts[rows["letters"].to_numpy(np.int64)] = rows["n"]
    counts = counts.reshape([SYMBOLS] * 4)
    model = np.full(SYMBOLS, 1 / SYMBOLS)
    for lead in (3, 2, 1, 0):
        seen = counts.sum(axis=tuple(range(lead)))
        model = (seen + 5 * model) / (seen.sum(axis=-1, keepdims=True) + 5)
    return np.log(model).astype(np.float32).reshape(-1)


def restore(span: str, model: list[float]) -> str:
    """The likeliest reading of a disguised stretch of lower-case text."""
    spaced = len(span) > 2 and all(c in SEPARATORS for c in span[1::2])
    paths = {0: (0.0, "")}  # by the last three symbols
    before = ""
    for c in span:
        after: dict[int, tuple[float, str]] = {}

        def offer(state: int, score: float, text: str, after: dict = after) -> None:
            if state not in after or after[state][0] < score:
                after[state] = (score, text)

        for state, (score, text) in paths.items():
            if spaced and c in SEPARATORS:
                offer(state, score, text)
                offer(0, score + model[state * SYMBOLS] - BREAK, text + " ")
                continue
            if c == before and not spaced:
                offer(state, score - HELD, text)
            for letter in LOOKALIKES.get(c, c):
                code = ord(letter) - 96 if "a" <= letter <= "z" else 27
                offer((state * SYMBOLS + code) % SYMBOLS**3, score + model[state * SYMBOLS + code] - (letter != c) * CHANGED, text + letter)
        if not (spaced and c in SEPARATORS):
            before = c
        paths = after if len(after) <= READINGS else dict(sorted(after.items(), key=lambda p: -p[1][0])[:READINGS])
    return max((score + model[state * SYMBOLS], text) for state, (score, text) in paths.items())[1]


def readings(word: str, model: list[float]) -> set[str]:
    """All ways to read a lower-case word: look-alikes as any of their letters,
    letters that repeat as one or two, and look-alikes at its ends also as
    punctuation."""
    word = _HELD.sub(r"\1\1", word)
    out = set()
    for start in {word, word.lstrip("@"), word.lstrip(_BESIDE), word.lstrip(_MARKS)}:
        for part in {start, start.rstrip("!"), start.rstrip(_BESIDE), start.rstrip(_MARKS)}:
            ways = [_ways(m[0]) for m in _RUNS.finditer(part)]
            if math.prod(map(len, ways)) <= MOST_READINGS:
                out.update(map("".join, itertools.product(*ways)))
            else:
                out.add(restore(part, model))
    return out - {""}


def _ways(run: str) -> list[str]:
    letters = LOOKALIKES.get(run[0], run[0])
    if len(run) == 1:
        return list(letters)
    return [*letters, *map("".join, itertools.product(letters, repeat=2))]


def _spaced_readings(text: str, model: list[float]) -> list[str]:
    """A string of readings for each row of single letters in a text."""
    out = []
    for match in _SPACED.finditer(text):
        if _LETTER.search(match[0]):
            parts = [match[0][::2], match[0][2::2], *restore(match[0], model).split()]
            out.append(" ".join(sorted(set().union(*(readings(part, model) for part in parts)))))
    return out


def _is_disguised(word: str) -> bool:
    core = word.strip(_MARKS) if word[-1] in _BESIDE or word[0] in _BESIDE else word
    return bool(_HELD.search(core)) or any(c in LOOKALIKES for c in core)


def restored_texts(texts: pa.Array, model: list[float], known: dict[str, tuple[str, bool]]) -> tuple[pa.Array, np.ndarray]:
    """Lower-case texts followed by the readings of their disguised words, and
    how many different words and rows of single letters were disguised in each.
    A letter that is merely doubled is read both ways but not counted.

    ``known`` keeps the readings of words from one call to the next.
    """
    texts = pc.fill_null(texts, "")
    words = pc.ascii_split_whitespace(pc.replace_substring_regex(texts, _BETWEEN_WORDS, " "))
    rows, coded = pc.list_parent_indices(words).to_numpy(), pc.list_flatten(words).dictionary_encode()
    traced = np.flatnonzero(pc.match_substring_regex(coded.dictionary, _TRACE).to_numpy(zero_copy_only=False))
    read, counted = [], np.zeros(len(traced), np.int64)
    if len(known) > KNOWN_WORDS:
        known.clear()
    for k, word in enumerate(coded.dictionary.take(pa.array(traced)).to_pylist()):
        if word not in known:
            known[word] = " ".join(readings(word, model) - {word}), _is_disguised(word)
        text, counted[k] = known[word]
        read.append(text)

    place = np.full(len(coded.dictionary), -1)
    place[traced] = np.arange(len(traced))
    place = place[coded.indices.to_numpy()]
    keys = np.unique(rows[place >= 0].astype(np.int64) * max(1, len(traced)) + place[place >= 0])
    row, place = np.divmod(keys, max(1, len(traced)))
    changed = np.bincount(row, counted[place], len(texts)).astype(np.int64)

    spaced = np.flatnonzero(pc.match_substring_regex(texts, _SPACED_TRACE).to_numpy(zero_copy_only=False))
    of_spaced = [""] * len(texts)
    for k, text in zip(spaced, texts.take(pa.array(spaced, pa.int64())).to_pylist(), strict=True):
        found = _spaced_readings(text, model)
        of_spaced[k] = " ".join(found)
        changed[k] += len(found)
    ends = np.searchsorted(row, np.arange(len(texts) + 1)).astype(np.int32)
    of_words = pc.binary_join(pa.ListArray.from_arrays(ends, pa.array(read, pa.string()).take(pa.array(place))), " ")
    return pc.binary_join_element_wise(texts.cast(pa.large_string()), of_words.cast(pa.large_string()), pa.array(of_spaced, pa.large_string()), pa.scalar(" ", pa.large_string())), changed
