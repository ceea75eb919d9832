"""Stored tables: refreshed words are forgotten, reruns write nothing, and a stop does no harm."""

from __future__ import annotations

import datetime
import os
import random
import re

import pytest

from tessera.operators import extract, incremental, index
from tessera.operators.word_store import refresh_word_index, search_stored_words, word_store

ARTICLES = "doc_id long, fetched_at timestamp_ntz, text string"
LINES = "source_file string, arrived_at timestamp_ntz, line string"


def day(k):
    return datetime.datetime(2026, 3, 1) + datetime.timedelta(days=k)


def files(folder):
    return {os.path.join(d, f) for d, _, names in os.walk(folder) for f in names}


def current_words(rows):
    """Words of the latest version of each document, the greatest text on ties."""
    latest = {}
    for doc, at, text in rows:
        latest[doc] = max(latest.get(doc, (at, False, "")), (at, text is not None, text or ""))
    return {(w, doc) for doc, (_, _, text) in latest.items() for w in re.findall(r"\w+", text.lower())}


def test_refreshed_words_equal_those_of_current_texts(spark, scratch):
    draw = random.Random(1)
    text = lambda: draw.choice([None, "", " ".join(draw.choice(["A", "b", "c", "d1", "é"]) for _ in range(4))])
    store, seen = word_store(spark, scratch), []
    for _ in range(5):
        rows = [(draw.randrange(12), day(draw.randrange(6)), text()) for _ in range(10)]
        refresh_word_index(store, spark.createDataFrame([*rows, *rows[:2]], ARTICLES))
        seen += rows
        found = [tuple(r) for r in store.read("postings").collect()]
        assert set(found) == current_words(seen) and len(found) == len(set(found))
    before = files(scratch)
    assert not refresh_word_index(word_store(spark, scratch), spark.createDataFrame(seen, ARTICLES))
    assert files(scratch) == before


def test_words_that_a_new_version_lacks_stop_finding_it(spark, scratch):
    store = word_store(spark, scratch)
    for k, texts in enumerate([["red fox", "red hen"], ["blue fox"]]):
        refresh_word_index(store, spark.createDataFrame([(n, day(k), t) for n, t in enumerate(texts)], ARTICLES))
    found = {q: {r.doc_id for r in search_stored_words(store, q).collect()} for q in ("red", "fox", "Blue fox", "red fox", "cat")}
    assert found == {"red": {1}, "fox": {0}, "Blue fox": {0}, "red fox": set(), "cat": set()}


def detection(doc, kind):
    return f'{{"meta":{{"{doc}":1}},"types":{{"1":{{"type":"{kind}","confidence":0.5}}}}}}'


def test_expired_documents_go_as_a_whole(spark, data_root, scratch):
    lines = spark.read.parquet(f"{data_root}/odd/detection_lines.parquet")
    store = incremental.detection_store(spark, scratch)
    incremental.store_with_mentions(store, lines)
    built = {tuple(r) for r in index.build_postings(extract.extract_detections(lines)).collect()}
    assert {tuple(r) for r in store.read("postings").collect()} == built
    last = {}
    for at, doc in extract.record_document_ids(lines, keep=("arrived_at",)).collect():
        last[doc] = max(at, last.get(doc, at))
    cutoff = datetime.datetime(2026, 3, 16)
    old = {doc for doc, at in last.items() if at < cutoff}
    assert incremental.expire_documents(store, str(cutoff)) == len(old) > 0
    before = files(scratch)
    assert incremental.expire_documents(store, str(cutoff)) == 0 and files(scratch) == before
    assert {tuple(r) for r in store.read("postings").collect()} == {(t, d) for t, d in built if d not in old} != built


def test_last_delivery_of_each_line_stays(spark):
    # Made-up lines.
    rows = [("a", 1, day(1), "x"), ("a", 1, day(2), ""), ("a", 2, day(1), "x"), ("a", 2, day(1), "y"), ("A", 1, day(1), "x"), ("A", 1, day(1), "x")]
    df = spark.createDataFrame(rows, "source_file string, line_no long, arrived_at timestamp_ntz, line string")
    once = extract.last_deliveries(df)
    assert {tuple(r) for r in once.collect()} == {rows[1], rows[3], rows[4]} and once.count() == 3
    assert sorted(extract.last_deliveries(once).collect()) == sorted(once.collect())
