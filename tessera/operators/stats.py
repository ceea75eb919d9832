"""Counts, reports and vocabularies over lines, detections and postings.

Line-level reports are computed from per-line facts (record flag, document id, number of
detections) in a single scan, with no explode. Exact distinct counts over postings group on the
column first. Approximate ones use HyperLogLog++ sketches that merge map-side, so they stay
cheap on skewed, very large indexes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.records import UNKNOWN_DOCUMENT
from tessera.functions.records import detections, document_id
from tessera.operators.extract import line_facts, parse_lines

# Relative standard deviation of the approximate distinct counts: about 1%, well inside a
# 10% error budget even for the largest counts.
APPROX_RSD = 0.01
#: Base-2 logarithm of a full sketch's registers, for the same error.
SKETCH_SIZE = 14


def index_build_report(lines: DataFrame) -> DataFrame:
    """One row: ``total_lines, parsed_lines, total_types, total_pairs, unique_docs``.

    Lines include blank, malformed and repeated ones. Pairs are detections with repeats
    counted. Types and documents are distinct over detections. One scan parses every line once.
    Each line yields its detections, or a single empty row when it has none, and one aggregate
    counts everything.
    """
    parsed = parse_lines(lines)
    ok, doc = F.col("_r").isNotNull(), document_id(F.col("_r"))
    rows = parsed.select(ok.alias("_ok"), doc.alias("_doc"), F.posexplode_outer(detections(F.col("_r"))).alias("_pos", "_det"))
    first = F.col("_pos").isNull() | (F.col("_pos") == 0)
    return rows.agg(
        F.count_if(first).alias("total_lines"),
        F.count_if(first & F.col("_ok")).alias("parsed_lines"),
        F.count_distinct("_det.object_type").alias("total_types"),
        F.count("_det").alias("total_pairs"),
        F.count_distinct(F.when(F.col("_det").isNotNull(), F.col("_doc"))).alias("unique_docs"),
    )


def parse_counts_by_file(lines: DataFrame) -> DataFrame:
    """Per ``source_file``: lines, records, detections, records without a document id, bad lines."""
    facts = line_facts(lines, keep=("source_file",))
    return facts.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if("is_record").alias("parsed_lines"),
        F.sum("n_detections").cast("bigint").alias("detections"),
        F.count_if(F.col("is_record") & (F.col("document_id") == UNKNOWN_DOCUMENT)).alias("unknown_records"),
        (F.count(F.lit(1)) - F.count_if("is_record")).alias("bad_lines"),
    )


def documents_without_detections(lines: DataFrame) -> DataFrame:
    """Documents of valid records that never get a detection, with their number of records.

    One aggregate keyed by document computes both the record count and whether any record had a
    detection, so no join is needed.
    """
    facts = line_facts(lines).select(
        F.inline(F.when(F.col("is_record"), F.array(F.struct("document_id", "n_detections"))))
    )
    per_doc = facts.groupBy("document_id").agg(F.count(F.lit(1)).alias("n_records"), F.max("n_detections").alias("_most"))
    return per_doc.where(F.col("_most") == 0).select("document_id", "n_records")


def quarantine_reason_counts(quarantined: DataFrame) -> DataFrame:
    """Per landed file and reason, the number of quarantined lines."""
    return quarantined.groupBy("source_file", "reason").agg(F.count(F.lit(1)).alias("lines"))


def type_distribution(detections: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` types with most detections: ``object_type, instances``, ties by type."""
    return (
        detections.groupBy("object_type")
        .agg(F.count(F.lit(1)).alias("instances"))
        .orderBy(F.desc("instances"), F.asc("object_type"))
        .limit(n)
    )


def index_summary(postings: DataFrame, term_col: str = "object_type", doc_col: str = "document_id") -> DataFrame:
    """One row: ``total_object_types`` and ``total_documents`` (distinct terms and documents)."""
    return postings.agg(
        F.count_distinct(term_col).alias("total_object_types"),
        F.count_distinct(doc_col).alias("total_documents"),
    )


def document_frequency(
    postings: DataFrame, term_col: str = "object_type", doc_col: str = "document_id", out_col: str = "n_documents"
) -> DataFrame:
    """Distinct documents per term, most frequent first, ties by term; no limit.

    ``postings`` are distinct pairs, so counting rows per term counts distinct documents.
    """
    return (
        postings.groupBy(term_col)
        .agg(F.count(F.lit(1)).alias(out_col))
        .orderBy(F.desc(out_col), F.asc(term_col))
    )


def list_types(postings: DataFrame, term_col: str = "object_type") -> DataFrame:
    """The vocabulary, ascending by code point."""
    return postings.select(term_col).distinct().orderBy(term_col)


def approx_document_frequency(
    detections: DataFrame, term_col: str = "object_type", doc_col: str = "document_id"
) -> DataFrame:
    """Per term, an estimate of its number of distinct documents (HyperLogLog sketches).

    A sketch grows with the documents that it has seen, so a long tail of rare terms takes little memory.
    """
    # Sketches skip empty strings, but the empty id is a document too: they get hashes.
    seen = detections.select(term_col, F.when(F.col(doc_col).isNotNull(), F.xxhash64(doc_col)).alias("_d"))
    sketches = seen.groupBy(term_col).agg(F.hll_sketch_agg("_d", SKETCH_SIZE).alias("_all"))
    return sketches.select(term_col, F.hll_sketch_estimate("_all").cast("double").alias("approx_documents"))


def approx_index_summary(
    detections: DataFrame, term_col: str = "object_type", doc_col: str = "document_id"
) -> DataFrame:
    """One row: estimates of the numbers of distinct terms and distinct documents."""
    return detections.agg(
        F.approx_count_distinct(term_col, rsd=APPROX_RSD).cast("double").alias("approx_object_types"),
        F.approx_count_distinct(doc_col, rsd=APPROX_RSD).cast("double").alias("approx_documents"),
    )


def saved_index_stats(postings: DataFrame) -> DataFrame:
    """One row: ``total_object_types, total_documents, object_frequency`` (type → documents).

    The map holds one entry per type, so its size is that of the vocabulary.
    """
    total_documents = postings.select(F.count_distinct("document_id")).scalar()
    freq = postings.groupBy("object_type").agg(F.count(F.lit(1)).alias("n"))
    per_type = freq.agg(
        F.count(F.lit(1)).alias("total_object_types"),
        F.map_from_entries(F.collect_list(F.struct("object_type", "n"))).alias("object_frequency"),
    )
    return per_type.select("total_object_types", total_documents.alias("total_documents"), "object_frequency")
