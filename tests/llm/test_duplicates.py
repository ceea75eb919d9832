"""Near-duplicates, repeated passages and benchmark copies against brute force on small rows."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from corpus_pipeline import drop_near_duplicates
from tessera.llm.components import connected_components
from tessera.llm.decontamination import find_benchmark_passages, without_benchmark_passages
from tessera.llm.fingerprints import PrefixHashes
from tessera.llm.line_runs import without_repeated_runs
from tessera.llm.near_duplicates import COORDINATES, near_duplicates, pairs_between_groups

SCHEMA = "doc_id long, text string, id string, runs int"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def smallest_reachable(nodes, edges):
    group = {x: x for x in nodes}
    for _ in nodes:
        for a, b in edges:
            group[a] = group[b] = min(group[a], group[b])
    return group


def test_components_of_paths_stars_and_loops(spark):
    edges = [(k, k + 1) for k in range(20, 50)] + [(3, k) for k in range(5, 12)] + [(60, 60), (61, 62), (62, 61)]
    expected = smallest_reachable({x for e in edges for x in e if e[0] != e[1]}, edges[:-3] + edges[-2:])
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == expected and len(found) == len(expected)


def test_near_duplicates_equal_brute_force(spark):
    draw = random.Random(3)
    base = [f"w{draw.randrange(500)}" for _ in range(120)]
    texts = {1000: None, 1001: "", 1002: " \n", 1003: "one two", 1004: "One  TWO", 1005: "x" * 50_000}
    for k in range(120):  # copies that drift apart, copies of copies and strangers
        words = base[:]
        for _ in range(draw.randrange(7)):
            words[draw.randrange(120)] = f"v{k}"
        texts[k] = " ".join(words if k % 3 else words[: 60 + k // 4])
    sets = {}
    for k, text in texts.items():
        words = re.findall("[^\x20\x09-\x0d]+", lower(text))
        sets[k] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    group = smallest_reachable(sets, links)
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in texts.items()], SCHEMA)
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert found == {k: (len(sets[k]), group[k], group[k] == k) for k in sets}
    assert near_duplicates(docs.limit(0)).count() == 0


def test_documents_without_id_stay_and_equal_rows_become_one(spark):
    text = " ".join(f"w{k}" for k in range(30))
    rows = [(1, text, "x", 1), (2, text, "x", 1), (2, text, "x", 1), (3, "other words", "x", 1), (3, "other words", "x", 1)]
    rows += [(None, text, "x", 1), (None, text, "x", 1), (None, "own words", "x", 1), (4, None, "x", 1)]
    found = drop_near_duplicates(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, {rows[k] for k in (0, 3, 5, 7, 8)}))


def posted_rows(spark, lists):
    """A row for each document in each posting list, all with the same ``brief`` and alone in their groups."""
    rows = [((k << 32) + value, doc, 4, [0] * COORDINATES, doc) for k, value, docs in lists for doc in docs]
    return spark.createDataFrame(rows, "posting long, id long, n_shingles long, brief array<tinyint>, group long")


def test_pairs_meet_although_an_earlier_coordinate_agrees_in_its_last_bits_only(spark):
    # Made-up postings: 1 and 257 end in the same 8 bits, so documents 1 and 2 first meet under (3, 9).
    grouped = posted_rows(spark, [(0, 1, [1, 3]), (0, 257, [2, 4]), (3, 9, [1, 2]), (5, 9, [1, 2])])
    no_sets = spark.createDataFrame([], "id long, shingles array<long>")
    assert {tuple(r) for r in pairs_between_groups(grouped, no_sets).collect()} == {(1, 2), (1, 3), (2, 4)}


def test_pairs_stay_although_common_shingles_end_in_the_same_bits(spark):
    # Made-up shingles: the first three of documents 1 and 2 end in the same 31 bits. Document 3 has one in common with them.
    grouped = posted_rows(spark, [(0, 1, [1, 2, 3])])
    same = [1, 1 + (1 << 31), 1 + (1 << 32), 2]
    sets = spark.createDataFrame([(1, same), (2, same), (3, [2, 3, 4, 5])], "id long, shingles array<long>")
    assert {tuple(r) for r in pairs_between_groups(grouped, sets).collect()} == {(1, 2)}


def without_later_copies(texts, least):
    """Delete every line of a run of enough words that begins further up as well."""
    runs, first = [], {}
    for k, text in sorted(texts.items()):
        lines = (text or "").split("\n")
        stop = len(lines) - (lines[-1] == "")
        for a in range(stop):
            for b in range(a + 1, stop + 1):
                if sum(len(x.split()) for x in lines[a:b]) >= least:
                    runs.append((tuple(lines[a:b]), k, a, b))
                    first.setdefault(tuple(lines[a:b]), (k, a))
    gone = {k: set() for k in texts}
    for run, k, a, b in runs:
        if first[run] != (k, a):
            gone[k].update(range(a, b))
    return {k: t and "\n".join(x for n, x in enumerate(t.split("\n")) if n not in gone[k]) for k, t in texts.items()}


@pytest.mark.parametrize("least", [1, 7])
def test_repeated_passages_equal_brute_force(spark, least):
    draw = random.Random(least)
    pool = [" ".join(draw.choice("abcd") for _ in range(draw.randrange(5))) for _ in range(6)]
    texts = {k: "\n".join(draw.choice(pool) for _ in range(draw.randrange(12))) for k in range(100)} | {500: None, 501: "", 502: "\n\n"}
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in texts.items()], SCHEMA)
    found = without_repeated_runs(docs, least)
    assert found.columns == docs.columns
    assert {r.doc_id: r.text for r in found.collect()} == without_later_copies(texts, least)
    assert without_repeated_runs(docs.limit(0)).count() == 0


def copied_words(text, items, window):
    split = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower(t))
    words, hit, names = split(text), set(), set()
    for name, item in items:
        item = split(item)
        for k in range(max(1, len(item) - window + 1) if item else 0):
            run = item[k : k + window]
            for at in range(len(words) - len(run) + 1):
                if words[at : at + len(run)] == run:
                    hit.update(range(at, at + len(run)))
                    names.add(name)
    return len(words), len(hit), sorted(names)


@pytest.mark.parametrize(("window", "block"), [(1, 1 << 20), (3, 1 << 20), (3, 40)])
def test_benchmark_passages_equal_brute_force(spark, window, block):
    draw = random.Random(window)
    text = lambda n: " ".join(draw.choice(["a", "b", "C", "é", "1x", "-"]) for _ in range(draw.randrange(n)))
    texts = {k: text(40) for k in range(60)} | {500: None, 501: ""}
    items = [(f"i{k}", text(9)) for k in range(8)] + [("none", None), ("blank", "--")]
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in texts.items()], SCHEMA)
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    expected = {k: copied_words(t, items, window) for k, t in texts.items()}
    found = find_benchmark_passages(docs, benchmark, window, block).collect()
    assert {r.doc_id: (r.n_words, sum(h.end - h.start for h in r.hits), r["items"]) for r in found} == expected
    kept = without_benchmark_passages(docs, benchmark, window, block)
    assert {r.doc_id for r in kept.collect()} == {k for k, (_, hit, _) in expected.items() if not hit}
    assert not any(r.hits for r in find_benchmark_passages(docs, benchmark.limit(0)).collect())


def alternating(letters):
    """A Thue-Morse word: it and its complement have equal polynomial hashes modulo any power of two."""
    return "".join(letters[bin(k).count("1") % 2] for k in range(4096))


def test_texts_of_alternating_patterns_stay_different(spark):
    pair = [alternating("ab"), alternating("ba")]
    docs = spark.createDataFrame([(k, text, "x", 1) for k, text in enumerate(pair)], SCHEMA)
    assert [r.text for r in without_repeated_runs(docs, 1).orderBy("doc_id").collect()] == pair
    assert near_duplicates(docs).where("kept").count() == 2
    a, b = (PrefixHashes(pa.array([x])) for x in pair)
    zero, size = np.array([0]), np.array([4096])
    assert a.common_extension(zero, b, zero, size)[0] == 0 and a.spans(zero, size) != b.spans(zero, size)


def test_many_blank_lines_before_a_passage(spark):
    text = "\n" * 40_000 + " ".join(f"w{k}" for k in range(60))
    docs = spark.createDataFrame([(1, text, "x", 1), (2, text, "x", 1)], SCHEMA)
    assert {r.doc_id: r.text for r in without_repeated_runs(docs).collect()} == {1: text, 2: ""}
