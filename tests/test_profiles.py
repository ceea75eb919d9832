"""Profiles, reach, ranked searches and postings by document against plain-Python versions, on whole test tables."""

from __future__ import annotations

import collections
import datetime
import os

import pytest
import expected as X
from tessera.operators import profiles, reach
from tessera.operators.document_store import document_store, search_all_stored, write_by_document

LINES = "source_file string, arrived_at timestamp_ntz, line string"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def test_hits_are_explained_from_the_buckets_of_their_documents(spark, scratch):
    # Made-up records.
    rows = [(f"cam{n}", "car", datetime.datetime(2026, 1, n + 1)) for n in range(20)]
    store = profiles.profile_store(spark, scratch)
    for kept in (rows[:5], rows):
        profiles.write_profiles(store, spark.createDataFrame(kept, "document_id string, object_type string, arrived_at timestamp_ntz"))
    hits = spark.createDataFrame([(1, "cam7"), (2, "cam7"), (3, "gone")], "command_id long, document_id string")
    explained = profiles.explain_hits(store, hits)
    assert {(r.command_id, str(r.type_counts)) for r in explained.collect()} == {(1, "{'car': 1}"), (2, "{'car': 1}"), (3, "None")}
    assert store.read("profiles").count() == 20
    assert len(explained.inputFiles()) < len(store.read("profiles").inputFiles())


def test_reach_counts_the_empty_id_and_takes_days_without_detections(spark, scratch):
    # Made-up records.
    line = '{"meta": {"": 1}, "types": {"1": {"type": "car"}}}'
    day = lambda n: datetime.datetime(2026, 1, n)
    store = reach.reach_store(spark, scratch)
    for rows in ([("a", day(1), line)], [("b", day(3), "")], [("b", day(3), "")]):
        reach.merge_lines_into_reach(store, spark.createDataFrame(rows, LINES))
    found = {(r.day.day, round(r.approx_documents)) for r in reach.type_reach(store).collect()}
    assert found == {(1, 1), (2, 1), (3, 1)}
    assert {r.day.day for r in reach.type_reach(store, days=2).collect()} == {1, 2}


def test_common_types_are_read_only_where_a_rare_one_is(spark, scratch):
    # Made-up postings: all documents have a car, two of them a crane as well.
    rows = [("car", f"d{n}") for n in range(300)] + [("crane", "d7"), ("crane", "d8"), ("bus", "d9")]
    store = document_store(spark, scratch)
    write_by_document(store, spark.createDataFrame(rows, "object_type string, document_id string"))
    both = search_all_stored(store, ["car", "crane", "car"])
    assert {r.document_id for r in both.collect()} == {"d7", "d8"}
    assert len(both.inputFiles()) <= 2 < len(store.read("postings").inputFiles())
    assert search_all_stored(store, ["car"]).count() == 300
    assert [search_all_stored(store, x).count() for x in ([], ["car", "gone"], ["bus", "crane"])] == [0, 0, 0]
