"""Searches matched with whole blocks of documents."""

from __future__ import annotations

from pyspark.sql import functions as F
from tessera.operators.search import search_batch, summarize_hits

QUERIES = "query_id long, op string, terms array<string>, exclude array<string>"


def shown(spark):
    """40 documents with a car, every second one with a dog too."""
    return spark.range(40).select(
        F.format_string("cam%02d", "id").alias("document_id"),
        F.explode(F.when(F.col("id") % 2 == 0, F.array(F.lit("car"), F.lit("dog"))).otherwise(F.array(F.lit("car")))).alias("object_type"),
    )


def test_null_documents_and_terms(spark):
    postings = spark.createDataFrame([("car", None), (None, "cam1"), ("car", "cam2"), ("car", "cam2")], "object_type string, document_id string")
    queries = spark.createDataFrame([(1, "term", ["car"], None), (2, "not", [], ["car"]), (3, "any", [None], None)], QUERIES)
    got = [tuple(r) for r in search_batch(postings, queries).collect()]
    assert sorted(got, key=str) == [(1, "cam2"), (1, None), (2, "cam1")]


def test_summaries_put_the_pieces_of_blocks_in_order(spark):
    queries = spark.createDataFrame([(1, "term", ["dog"], None), (2, "any", ["dog"], None), (3, "term", ["ghost"], None), (4, "all", [], None)], QUERIES)
    summaries = summarize_hits(shown(spark), queries)
    dogs = ",".join(f"cam{i:02d}" for i in range(0, 40, 2))
    assert sorted(tuple(r) for r in summaries.collect()) == [(1, 20, dogs), (2, 20, dogs), (3, 0, ""), (4, 0, "")]
    # Single matches would have to be dealt by query and document.
    assert "query_id" not in " ".join(x for x in summaries._jdf.queryExecution().executedPlan().toString().splitlines() if "rangepartitioning" in x)
