"""Incremental index maintenance: fold newly landed detection lines into stored tables.

The tables lie in a :class:`~tessera.sources.bucket_store.BucketStore`, by document or by type. A
merge looks up only the buckets of the documents and types that it brings, and all it writes
becomes visible in one commit. After a stop at any point, the same merge can run again.

``deliveries`` is the ledger of what has been merged, so a delivery counts once however often it
is handed in.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.records import as_float32, passes_threshold
from tessera.operators.extract import extract_detections, record_document_ids
from tessera.operators.index import build_postings
from tessera.sources.bucket_store import BucketStore, StoredTable

PAIR = ["object_type", "document_id"]
DELIVERY = ["source_file", "arrived_at"]
TABLES = {
    "postings": StoredTable("object_type string, document_id string", "document_id"),
    "type_docs": StoredTable("object_type string, document_id string", "document_id"),
    "type_stats": StoredTable("object_type string, n_documents bigint, total_instances bigint, conf_sum double", "object_type"),
    "mentions": StoredTable("document_id string, last_at timestamp_ntz", "document_id"),
    "deliveries": StoredTable("source_file string, arrived_at timestamp_ntz", "source_file"),
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the session names in ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    return root.rstrip("/")


def detection_store(spark: SparkSession, path: str) -> BucketStore:
    """The postings and statistics stored at ``path``; a new store is empty."""
    return BucketStore(spark, path, TABLES)


def not_stored(store: BucketStore, table: str, rows: DataFrame) -> DataFrame:
    """The rows that ``table`` doesn't hold yet, looked up in their buckets only."""
    return rows.join(store.read(table, store.touched(table, rows)), rows.columns, "left_anti")


def _new_deliveries(store: BucketStore, lines: DataFrame) -> DataFrame:
    return not_stored(store, "deliveries", lines.select(*DELIVERY).distinct()).checkpoint()


def merge_lines_into_postings(store: BucketStore, lines: DataFrame) -> bool:
    """Add the postings of ``lines`` (``source_file, arrived_at, line``) that the store doesn't hold yet.

    Deliveries in the ledger are skipped. False if there was no other, and nothing was written.
    """
    deliveries = _new_deliveries(store, lines)
    if deliveries.isEmpty():
        return False
    pairs = build_postings(extract_detections(lines.join(deliveries, DELIVERY, "left_semi"), keep=())).checkpoint()
    store.commit(f"merge-{uuid.uuid4().hex}", added={"postings": not_stored(store, "postings", pairs), "deliveries": deliveries})
    return True


def add_type_stats(store: BucketStore, detections: DataFrame, name: str, min_confidence: float = 0.0, deliveries: DataFrame | None = None) -> None:
    """Fold detections into the stored per-type documents, instances and confidence sums, in one commit.

    Instances and sums of 32-bit confidences add up. Documents count once for each type.
    """
    kept = detections.where(passes_threshold(F.col("confidence"), min_confidence))
    pairs = kept.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("n"), F.sum(as_float32(F.col("confidence")).cast("double")).alias("s")).checkpoint()
    new_docs = not_stored(store, "type_docs", pairs.select(*PAIR)).checkpoint()
    more = new_docs.groupBy("object_type").agg(F.count(F.lit(1)).alias("d"))
    more = pairs.groupBy("object_type").agg(F.sum("n").alias("n"), F.sum("s").alias("s")).join(more, "object_type", "left")
    buckets = store.touched("type_stats", pairs)
    stats = store.read("type_stats", buckets).join(more, "object_type", "full_outer")
    total = lambda old, new: (F.coalesce(old, F.lit(0)) + F.coalesce(new, F.lit(0))).alias(old)
    stats = stats.select("object_type", total("n_documents", "d"), total("total_instances", "n"), total("conf_sum", "s"))
    added = {"type_docs": new_docs} | ({} if deliveries is None else {"deliveries": deliveries})
    store.commit(name, added, replaced={"type_stats": (stats, buckets)})


def merge_lines_into_type_stats(store: BucketStore, lines: DataFrame, min_confidence: float = 0.0) -> bool:
    """Fold ``lines`` into the stored statistics; deliveries in the ledger are skipped, as for postings."""
    deliveries = _new_deliveries(store, lines)
    if deliveries.isEmpty():
        return False
    detections = extract_detections(lines.join(deliveries, DELIVERY, "left_semi"), keep=())
    add_type_stats(store, detections, f"merge-{uuid.uuid4().hex}", min_confidence, deliveries)
    return True


def read_type_stats(store: BucketStore) -> DataFrame:
    """The per-type statistics: ``object_type, n_documents, total_instances, avg_confidence``."""
    mean = (F.col("conf_sum") / F.col("total_instances")).alias("avg_confidence")
    return store.read("type_stats").select("object_type", "n_documents", "total_instances", mean)


def store_with_mentions(store: BucketStore, lines: DataFrame) -> None:
    """Fill a new store with the postings of ``lines`` and the last arrival of a record of each document."""
    mentions = record_document_ids(lines, keep=("arrived_at",)).groupBy("document_id").agg(F.max("arrived_at").alias("last_at"))
    store.commit("build", added={"postings": build_postings(extract_detections(lines, keep=())), "mentions": mentions})


def expire_documents(store: BucketStore, cutoff: str) -> int:
    """Remove every document that no record since ``cutoff`` belongs to, and say how many there were.

    Only the buckets of these documents are written anew. Without such documents nothing is written.
    """
    expired = store.read("mentions").where(F.col("last_at") < F.lit(cutoff).cast("timestamp_ntz")).select("document_id").checkpoint()
    count = expired.count()
    if count:
        buckets = store.touched("mentions", expired)
        kept = {t: (store.read(t, buckets).join(expired, "document_id", "left_anti"), buckets) for t in ("postings", "mentions")}
        store.commit(f"expire-{uuid.uuid4().hex}", replaced=kept)
    return count
