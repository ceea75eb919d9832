"""Building the index: postings, the comma-joined text index and per-type statistics.

The central table is **postings**, one row per distinct ``(object_type, document_id)``. It is
deduplicated on both columns, so a hot type or a hot document spreads over many partitions and
map-side partial aggregation collapses repeats before the shuffle. The comma-joined index
``object_type -> "id1,id2,..."`` is an export format built from postings. Each type's id list
then lives in one cell, so searches and statistics never use it.

Statistics are aggregated in two levels. The first groups by ``(object_type, document_id)`` and
carries instance counts and 32-bit confidence sums. The second groups by ``object_type`` alone
and sees at most one row per posting. A type holding a third of all detections therefore never
funnels its raw rows into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.records import as_float32, passes_threshold


def build_postings(detections: DataFrame, term_col: str = "object_type", doc_col: str = "document_id") -> DataFrame:
    """Distinct ``(object_type, document_id)`` pairs of all detections."""
    return detections.select(term_col, doc_col).distinct()


def join_sorted_ids(rows: DataFrame, group: str, doc_col: str, out_col: str, sums: Sequence[str] = ()) -> DataFrame:
    """Per ``group``: its ids sorted by code point and joined with one comma, ``n_documents`` and ``sums``.

    ``rows`` has each id of a group once. Rows are dealt by ranges of group and id, so the list of a
    hot group is sorted and joined piece by piece in many tasks; the last step only puts the
    pieces, one for each range, behind each other.
    """
    rows = rows.select(group, F.col(doc_col).cast("string").alias("_id"), *sums).repartitionByRange(group, "_id")
    pieces = rows.withColumn("_piece", F.spark_partition_id()).groupBy(group, "_piece").agg(
        F.array_join(F.array_sort(F.collect_list("_id")), ",").alias("_ids"), F.count(F.lit(1)).alias("n_documents"), *[F.sum(c).alias(c) for c in sums]
    )
    return pieces.groupBy(group).agg(
        F.array_join(F.array_sort(F.collect_list(F.struct("_piece", "_ids")))["_ids"], ",").alias(out_col),
        F.sum("n_documents").alias("n_documents"),
        *[F.sum(c).alias(c) for c in sums],
    )


def build_index(
    postings: DataFrame, term_col: str = "object_type", doc_col: str = "document_id", out_col: str = "documents"
) -> DataFrame:
    """One row per term with its documents sorted (as strings, by code point) and comma-joined.

    ``postings`` must already be distinct.
    """
    return join_sorted_ids(postings, term_col, doc_col, out_col).select(term_col, out_col)


def _per_posting_stats(detections: DataFrame, min_confidence: float) -> DataFrame:
    kept = detections.where(passes_threshold(F.col("confidence"), min_confidence))
    return kept.groupBy("object_type", "document_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(as_float32(F.col("confidence")).cast("double")).alias("_s"),
    )


def _per_type_stats(per_posting: DataFrame) -> DataFrame:
    return per_posting.groupBy("object_type").agg(
        F.count(F.lit(1)).alias("n_documents"),
        F.sum("_n").alias("total_instances"),
        (F.sum("_s") / F.sum("_n")).alias("avg_confidence"),
    )


def build_index_with_stats(detections: DataFrame, min_confidence: float = 0.0) -> DataFrame:
    """Index of detections at or above ``min_confidence`` with mean confidence and instance count.

    Columns: ``object_type, documents, avg_confidence, total_instances``. The mean is taken over
    kept detections, each narrowed to a 32-bit float first; instances count every kept object.
    """
    return index_with_stats(_per_posting_stats(detections, min_confidence), "_n", "_s")


def index_with_stats(per_posting: DataFrame, instances: str, conf_sum: str) -> DataFrame:
    """The same from one row per posting with its number of instances and sum of confidences."""
    stats = join_sorted_ids(per_posting, "object_type", "document_id", "documents", [instances, conf_sum])
    mean = (F.col(conf_sum) / F.col(instances)).alias("avg_confidence")
    return stats.select("object_type", "documents", mean, F.col(instances).alias("total_instances"))


def type_confidence_stats(detections: DataFrame, min_confidence: float = 0.5) -> DataFrame:
    """Per type at a threshold: ``n_documents, total_instances, avg_confidence`` (no id list)."""
    stats = _per_type_stats(_per_posting_stats(detections, min_confidence))
    return stats.select("object_type", "n_documents", "total_instances", "avg_confidence")


def confident_postings(detections: DataFrame, min_confidence: float = 0.5) -> DataFrame:
    """Postings of the detections that pass the threshold."""
    return build_postings(detections.where(passes_threshold(F.col("confidence"), min_confidence)))


DEFAULT_THRESHOLDS = (0.0, 0.25, 0.5, 0.75, 0.9)


def threshold_sweep(detections: DataFrame, thresholds: Sequence[float] = DEFAULT_THRESHOLDS) -> DataFrame:
    """Per ``(threshold, object_type)``: documents, instances and mean confidence that survive.

    Per posting, one row has the counts and sums of all thresholds. Detections are never repeated for
    the thresholds that they pass, and only the few rows per type are turned into one per threshold.
    """
    c, n = F.col("confidence"), range(len(thresholds))
    value = as_float32(c).cast("double")
    passed = [passes_threshold(c, float(t)) for t in thresholds]
    per_posting = detections.where(passes_threshold(c, float(min(thresholds)))).groupBy("object_type", "document_id").agg(
        *[F.count_if(passed[i]).alias(f"_n{i}") for i in n], *[F.sum(F.when(passed[i], value)).alias(f"_s{i}") for i in n]
    )
    per_type = per_posting.groupBy("object_type").agg(
        *[F.count_if(F.col(f"_n{i}") > 0).alias(f"_d{i}") for i in n], *[F.sum(f"_{x}{i}").alias(f"_{x}{i}") for x in "ns" for i in n]
    )
    rows = [
        F.struct(
            F.lit(float(t)).alias("threshold"),
            F.col(f"_d{i}").alias("n_documents"),
            F.col(f"_n{i}").alias("total_instances"),
            F.try_divide(f"_s{i}", f"_n{i}").alias("avg_confidence"),
        )
        for i, t in enumerate(thresholds)
    ]
    stats = per_type.select("object_type", F.inline(F.array(*rows))).where("n_documents > 0")
    return stats.select("threshold", "object_type", "n_documents", "total_instances", "avg_confidence")


def preview_index(postings: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` index rows with the smallest terms, with documents in full.

    Only the ``n`` smallest terms are joined back to postings, so the preview never builds
    the id lists of the whole index.
    """
    # Counting, and the same filter in both uses, lets Spark compute the postings once.
    postings = postings.where(F.col("object_type").isNotNull())
    per_term = postings.groupBy("object_type").agg(F.count(F.lit(1)).alias("_n"))
    first_terms = per_term.where("_n > 0").orderBy("object_type").limit(n)
    return build_index(postings.join(F.broadcast(first_terms), "object_type")).orderBy("object_type")


def frequent_pairs(postings: DataFrame, min_documents: int = 10) -> DataFrame:
    """Pairs of types that share at least ``min_documents`` documents: ``type_a, type_b, n_documents, overlap``.

    ``type_a`` is the smaller by code point. ``overlap`` is the number of shared documents divided
    by the number that have at least one of the two. Rarer types are dropped before types
    of the same document meet.
    """
    sizes = postings.groupBy("object_type").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") >= min_documents)
    frequent = postings.join(sizes, "object_type")
    a, b = (frequent.select("document_id", F.col("object_type").alias(f"type_{x}"), F.col("size").alias(f"size_{x}")) for x in "ab")
    both = a.join(b, "document_id").where("type_a < type_b").groupBy("type_a", "type_b", "size_a", "size_b")
    shared = both.agg(F.count(F.lit(1)).alias("n_documents")).where(F.col("n_documents") >= min_documents)
    return shared.selectExpr("type_a", "type_b", "n_documents", "n_documents / (size_a + size_b - n_documents) as overlap")


def merge_postings(*postings: DataFrame) -> DataFrame:
    """The union of several postings tables, distinct."""
    out = postings[0].select("object_type", "document_id")
    for p in postings[1:]:
        out = out.unionByName(p.select("object_type", "document_id"))
    return out.distinct()


def compare_postings(saved: DataFrame, built: DataFrame) -> DataFrame:
    """Postings present in exactly one input, with ``side`` ``saved_only`` or ``built_only``.

    Done as one tagged union and one aggregate on the pair, with no join.
    """
    tagged = saved.select("object_type", "document_id", F.lit(1).alias("_a"), F.lit(0).alias("_b")).unionByName(
        built.select("object_type", "document_id", F.lit(0).alias("_a"), F.lit(1).alias("_b"))
    )
    sides = tagged.groupBy("object_type", "document_id").agg(F.max("_a").alias("_a"), F.max("_b").alias("_b"))
    return sides.where(F.col("_a") != F.col("_b")).select(
        "object_type",
        "document_id",
        F.when(F.col("_a") == 1, F.lit("saved_only")).otherwise(F.lit("built_only")).alias("side"),
    )
