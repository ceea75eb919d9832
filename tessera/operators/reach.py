"""How many documents showed each type lately, from a small stored summary per day and type.

A summary is a HyperLogLog sketch of the documents with a detection of the type on that day.
Sketches of several days can be united, so any span of days is answered without the records or
postings it came from, and a document seen on several days counts once. A delivery changes only
the summaries of its own days. Merging it again changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.extract import extract_detections
from tessera.sources.bucket_store import BucketStore, StoredTable

#: Base-2 logarithm of a full sketch's registers: 4 KB, and a standard error of 1.6%.
SKETCH_SIZE = 12
TABLES = {
    "summaries": StoredTable("day date, object_type string, documents binary", "day"),
    "days": StoredTable("day date", "day"),
}


def reach_store(spark: SparkSession, path: str) -> BucketStore:
    """The summaries stored at ``path``; a new store is empty."""
    return BucketStore(spark, path, TABLES)


def merge_lines_into_reach(store: BucketStore, lines: DataFrame) -> None:
    """Add ``lines`` (``arrived_at, line``) to the summaries of the days on which they arrived."""
    day = F.to_date("arrived_at").alias("day")
    days = lines.select(day).distinct().checkpoint()
    buckets = store.touched("days", days)
    # Sketches skip empty strings, but the empty id is a document too: they get hashes.
    seen = extract_detections(lines, keep=("arrived_at",)).select(day, "object_type", F.xxhash64("document_id").alias("_d"))
    new = seen.groupBy("day", "object_type").agg(F.hll_sketch_agg("_d", SKETCH_SIZE).alias("documents"))
    united = store.read("summaries", buckets).unionByName(new).groupBy("day", "object_type").agg(F.hll_union_agg("documents").alias("documents"))
    store.commit(
        f"reach-{uuid.uuid4().hex}",
        replaced={"summaries": (united, buckets), "days": (store.read("days", buckets).unionByName(days).distinct(), buckets)},
    )


def type_reach(store: BucketStore, days: int = 7) -> DataFrame:
    """Per day and type, about how many documents showed it in the ``days`` days up to that one.

    Returns ``day, object_type, approx_documents`` for every type seen in that span. Days without
    deliveries have rows too, up to the last day on which any line arrived.
    """
    last = store.read("days").agg(F.max("day").alias("_last")).scalar()
    until = F.least(F.date_add("day", days - 1), last)
    spans = store.read("summaries").select(F.explode(F.sequence("day", until)).alias("day"), "object_type", "documents")
    united = spans.groupBy("day", "object_type").agg(F.hll_union_agg("documents").alias("_all"))
    return united.select("day", "object_type", F.hll_sketch_estimate("_all").cast("double").alias("approx_documents"))
