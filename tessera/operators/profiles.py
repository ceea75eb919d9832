"""The forward index: what each document shows, stored for lookups by document id."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.bucket_store import BucketStore, StoredTable

TABLES = {
    "profiles": StoredTable(
        "document_id string, type_counts map<string, bigint>, first_arrived_at timestamp_ntz, last_arrived_at timestamp_ntz",
        "document_id",
        order="document_id",
    )
}


def document_profiles(detections: DataFrame) -> DataFrame:
    """Per document: detections of each type, and the first and last arrival of one.

    ``detections`` have ``document_id, object_type, arrived_at``. Repeated ones count again. They are
    counted by document and type first, so a document that most records fall to is no hot key.
    """
    arrival = [F.min("arrived_at").alias("_first"), F.max("arrived_at").alias("_last")]
    counts = detections.groupBy("document_id", "object_type").agg(F.count(F.lit(1)).alias("_n"), *arrival)
    return counts.groupBy("document_id").agg(
        F.map_from_entries(F.collect_list(F.struct("object_type", "_n"))).alias("type_counts"),
        F.min("_first").alias("first_arrived_at"),
        F.max("_last").alias("last_arrived_at"),
    )


def profile_store(spark: SparkSession, path: str) -> BucketStore:
    """The profiles stored at ``path``; a new store is empty."""
    return BucketStore(spark, path, TABLES)


def write_profiles(store: BucketStore, detections: DataFrame) -> None:
    """Replace all stored profiles by those of ``detections``, in one commit."""
    store.commit(f"profiles-{uuid.uuid4().hex}", replaced={"profiles": (document_profiles(detections), range(store.buckets))})


def explain_hits(store: BucketStore, hits: DataFrame) -> DataFrame:
    """``hits`` with the profiles of their ``document_id``; reads only the buckets of these documents."""
    return hits.join(store.read("profiles", store.touched("profiles", hits)), "document_id", "left")
