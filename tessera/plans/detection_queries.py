"""Queries over landed detection lines, each a function of ``(spark, tables_dir)``.

``tables_dir`` is a folder of Parquet tables; these queries read ``detection_lines`` (one row
per line of a landed JSON Lines file: ``source_file, line_no, arrived_at, line``). Each
returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import export, extract, index, search, stats
from tessera.sources.tables import read_table

DETECTION_LINES = "detection_lines"


def detection_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, DETECTION_LINES)


def _detections(spark: SparkSession, tables_dir: str, keep=()) -> DataFrame:
    return extract.extract_detections(detection_lines(spark, tables_dir), keep=keep)


def _postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return index.build_postings(_detections(spark, tables_dir))


def extract_detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per detected object: source_file, line_no, object_key, object_type, document_id, confidence."""
    return _detections(spark, tables_dir, keep=("source_file", "line_no"))


def record_document_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The document of every valid record line: source_file, line_no, document_id."""
    return extract.record_document_ids(detection_lines(spark, tables_dir))


def quarantine_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line that is not a usable record, unchanged, with its reason."""
    return extract.quarantine_bad_lines(detection_lines(spark, tables_dir))


def quarantine_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined lines per landed file and reason, for ingest alerting."""
    return stats.quarantine_reason_counts(quarantine_bad_lines(spark, tables_dir))


def frequent_type_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Object types that appear together in at least ten documents, with their overlap."""
    return index.frequent_pairs(_postings(spark, tables_dir))


def build_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (object_type, document_id) pairs of all detections."""
    return _postings(spark, tables_dir)


def confident_postings(spark: SparkSession, tables_dir: str, min_confidence: float = 0.5) -> DataFrame:
    """Postings of detections with confidence >= 0.5."""
    return index.confident_postings(_detections(spark, tables_dir), min_confidence)


def type_confidence_stats(spark: SparkSession, tables_dir: str, min_confidence: float = 0.5) -> DataFrame:
    """Per type at confidence >= 0.5: n_documents, total_instances, avg_confidence."""
    return index.type_confidence_stats(_detections(spark, tables_dir), min_confidence)


def threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per threshold in {0, .25, .5, .75, .9} and type: documents, instances, mean confidence."""
    return index.threshold_sweep(_detections(spark, tables_dir))


def unexportable_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings the tab-separated text index cannot carry back unchanged."""
    return export.unexportable_postings(_postings(spark, tables_dir))


def parse_counts_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: lines, records, detections, records without document id, bad lines."""
    return stats.parse_counts_by_file(detection_lines(spark, tables_dir))


def documents_without_detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents of valid records that no search can find, with their record counts."""
    return stats.documents_without_detections(detection_lines(spark, tables_dir))


def approx_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per type, an estimate of its number of distinct documents."""
    return stats.approx_document_frequency(_detections(spark, tables_dir))


def approx_index_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimates of the numbers of distinct types and documents."""
    return stats.approx_index_summary(_detections(spark, tables_dir))


def build_object_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The plain index: per type, its sorted, comma-joined document ids."""
    return index.build_index(_postings(spark, tables_dir))


def build_object_index_with_stats(spark: SparkSession, tables_dir: str, min_confidence: float = 0.0) -> DataFrame:
    """The statistics index at threshold 0.0: documents, avg_confidence, total_instances."""
    return index.build_index_with_stats(_detections(spark, tables_dir), min_confidence)


def index_build_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines read and parsed, distinct types, detections and distinct documents."""
    return stats.index_build_report(detection_lines(spark, tables_dir))


def object_type_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 types with most detections."""
    return stats.type_distribution(_detections(spark, tables_dir), 20)


def preview_object_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 index rows with the smallest types, documents in full."""
    return index.preview_index(_postings(spark, tables_dir), 20)


def all_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with at least one detection."""
    return search.all_documents(_postings(spark, tables_dir))


def search_term(spark: SparkSession, tables_dir: str, term: str = "door") -> DataFrame:
    """Documents containing the type ``door``."""
    return search.search_term(_postings(spark, tables_dir), term)


def search_all(
    spark: SparkSession, tables_dir: str, terms=("person", "backpack", "car", "person")
) -> DataFrame:
    """Documents containing every one of person, backpack and car."""
    return search.search_all(_postings(spark, tables_dir), list(terms))


def search_any(spark: SparkSession, tables_dir: str, terms=("dumpster", "forklift", "ghost")) -> DataFrame:
    """Documents containing any of dumpster, forklift, ghost."""
    return search.search_any(_postings(spark, tables_dir), list(terms))


def search_not(
    spark: SparkSession, tables_dir: str, include=("car", "truck"), exclude=("person",)
) -> DataFrame:
    """Documents with a car or a truck and no person."""
    return search.search_not(_postings(spark, tables_dir), list(include), list(exclude))


def search_complement(spark: SparkSession, tables_dir: str, exclude=("person", "Person")) -> DataFrame:
    """Indexed documents with neither person nor Person."""
    return search.search_complement(_postings(spark, tables_dir), list(exclude))


def document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct documents per type, most frequent first."""
    return stats.document_frequency(_postings(spark, tables_dir))


def index_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbers of distinct types and distinct documents in the postings."""
    return stats.index_summary(_postings(spark, tables_dir))


def list_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vocabulary of types, ascending."""
    return stats.list_types(_postings(spark, tables_dir))
