"""Periodic runs against a search that tries every period at every place."""

import random
import re

import numpy as np

from tessera.llm.periodic_runs import LEAST_REPEATS, LEAST_WORDS, WaveletTree, collapse_runs, find_runs

SCHEMA = "doc_id long, text string, runs string"


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // LEAST_REPEATS + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(LEAST_WORDS, LEAST_REPEATS * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def nested(draw, depth, letters):
    """Words in repeats of repeats, so that runs lie in and next to each other."""
    if not depth:
        return [draw.randrange(letters)]
    out = []
    for _ in range(draw.randrange(1, 4)):
        out += nested(draw, depth - 1, letters) * draw.choice([1, 1, 2, 3, 4, 9])
    return out[:300]


def test_runs_equal_brute_force():
    draw = random.Random(13)
    count = 0
    for _ in range(400):
        texts = [nested(draw, draw.randrange(1, 5), draw.choice([1, 2, 3, 9])) for _ in range(draw.randrange(1, 4))]
        for words in texts:
            if draw.random() < 0.4:
                words[draw.randrange(len(words))] = 1
        first = np.cumsum([0, *map(len, texts)])
        expected = [(int(at) + s, n, p) for at, words in zip(first, texts, strict=False) for s, n, p in plain_runs(words)]
        assert [tuple(r) for r in find_runs(np.array(sum(texts, [])), first).tolist()] == expected
        count += len(expected)
    assert count > 500


def test_range_successor():
    random_ = np.random.default_rng(1)
    for size in (1, 2, 63, 64, 65, 200):
        values = random_.permutation(size)
        low = random_.integers(0, size, 300)
        high = random_.integers(low, size + 1)
        least = random_.integers(0, size + 3, 300)
        expected = [min((v for v in values[a:b] if v >= x), default=-1) for a, b, x in zip(low, high, least, strict=True)]
        assert WaveletTree(values).successor(low, high, least, -1).tolist() == expected


def test_collapsed_texts(spark):
    draw = random.Random(5)
    texts = {k: " \n".join(f"é{w}" for w in nested(draw, 3, 3)) + " " for k in range(60)}
    texts |= {100: None, 101: "", 102: " \t", 103: "a " * 24, 104: "a " * 23, 105: "A a " * 12}
    rows = [(k, t, "x") for k, t in texts.items()] + [(None, "a " * 24, "x"), (103, texts[103], "x")]
    found = collapse_runs(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    for row in found:
        words = re.findall("[^\x20\x09-\x0d]+", texts.get(row.doc_id, "a " * 24) or "")
        runs = plain_runs(words)
        gone = {i for s, n, p in runs for i in range(s + p, s + n)}
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        assert (row.n_words, [tuple(r) for r in row.runs], row.collapsed) == (len(words), runs, kept)
    assert collapse_runs(spark.createDataFrame([], SCHEMA)).count() == 0
