"""Postings stored by document, for searches that need a rare type together with common ones.

The buckets go by document, and each has the postings of its documents in the order of their
types. The documents of a rare type lie in few buckets, and only there can a document have the
other types too. So the postings of a common type are read in these buckets alone, which a table
that is stored by type can't offer.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import search
from tessera.sources.bucket_store import BucketStore, StoredTable

TABLES = {
    "postings": StoredTable("object_type string, document_id string", "document_id", order="object_type"),
    "counts": StoredTable("object_type string, n_documents bigint", "object_type"),
}


def document_store(spark: SparkSession, path: str) -> BucketStore:
    """The postings stored at ``path``; a new store is empty."""
    return BucketStore(spark, path, TABLES)


def write_by_document(store: BucketStore, postings: DataFrame) -> None:
    """Replace what is stored by ``postings`` (distinct pairs) and the number of documents of each type."""
    postings = postings.checkpoint()
    counts = postings.groupBy("object_type").agg(F.count(F.lit(1)).alias("n_documents"))
    every = range(store.buckets)
    store.commit(f"build-{uuid.uuid4().hex}", replaced={"postings": (postings, every), "counts": (counts, every)})


def search_all_stored(store: BucketStore, terms: Sequence[str]) -> DataFrame:
    """Documents that contain every distinct one of ``terms``; an empty list matches nothing.

    Looks up the buckets of the rarest type first, unless it has more documents than there are
    buckets: then most buckets have one of them, and all are read at once.
    """
    wanted = store.spark.createDataFrame([(t,) for t in sorted(set(terms))], "object_type string")
    counts = store.read("counts", store.touched("counts", wanted)).join(F.broadcast(wanted), "object_type").collect()
    if len(counts) < len(set(terms)) or not counts:
        return store.read("postings", []).select("document_id")
    n, rarest = min((r.n_documents, r.object_type) for r in counts)
    buckets = None if n > store.buckets else store.touched("postings", store.read("postings").where(F.col("object_type") == rarest))
    return search.search_all(store.read("postings", buckets), terms)
