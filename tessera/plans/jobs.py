"""Runnable build jobs: read landed files, write the index, and report what was built.

Each job parses every input line exactly once. It aggregates to a compact per-pair table,
writes that table under the session's ``spark.checkpoint.dir`` to cut lineage, and derives
every output and report from it. A lost executor therefore never sends the job back to the
raw JSON. Outputs are replaced with Spark's overwrite commit, so a rerun after a stop leaves
only complete new output.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.records import as_float32, detections, document_id, passes_threshold
from tessera.operators.export import unexportable_postings
from tessera.operators.extract import parse_lines, quarantine_bad_lines
from tessera.operators.index import build_index, index_with_stats, merge_postings
from tessera.operators.incremental import checkpoint_root
from tessera.operators.words import word_postings
from tessera.sources.index_text import read_saved_index, write_index_stats_csv, write_index_tsv
from tessera.sources.postings_store import write_postings
from tessera.sources.tables import scan_records


def _work_dir(spark: SparkSession, job: str) -> str:
    return f"{checkpoint_root(spark)}/tessera/{job}-{uuid.uuid4().hex}"


def pair_counts(lines: DataFrame, min_confidence: float | None = None) -> DataFrame:
    """Per ``(object_type, document_id)``: instances, 32-bit confidence sum, and line counters.

    Each line contributes its detections, or a single empty row when it has none, so the
    ``(NULL, NULL)`` group carries the counts of lines without detections. Summing ``lines``
    and ``parsed_lines`` over all groups gives the line totals. With ``min_confidence`` only
    detections that pass the threshold count as instances.
    """
    parsed = parse_lines(lines)
    ok = F.col("_r").isNotNull()
    doc = document_id(F.col("_r"))
    dets = detections(F.col("_r"))
    if min_confidence is not None:
        dets = F.filter(dets, lambda d: passes_threshold(d["confidence"], min_confidence))
    per_line = parsed.select(ok.alias("_ok"), doc.alias("_doc"), F.posexplode_outer(dets).alias("_pos", "_det"))
    first = F.col("_pos").isNull() | (F.col("_pos") == 0)
    found = F.when(F.col("_det").isNotNull(), F.col("_doc"))
    return per_line.groupBy(F.col("_det.object_type").alias("object_type"), found.alias("document_id")).agg(
        F.count("_det").alias("instances"),
        F.sum(as_float32(F.col("_det.confidence")).cast("double")).alias("conf_sum"),
        F.count_if(first).alias("lines"),
        F.count_if(first & F.col("_ok")).alias("parsed_lines"),
    )


def _materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def build_object_index_job(
    spark: SparkSession, input_path: str, output_path: str, postings_path: str | None = None, top_n: int = 20, quarantine_path: str | None = None
) -> dict:
    """Plain build: JSON Lines under ``input_path`` → ``object_type<TAB>ids`` lines at ``output_path``.

    Returns the build report: lines loaded and parsed, distinct types, detections, distinct
    documents, the ``top_n`` types by detections, the index preview, and the postings the
    text file cannot carry back. With ``postings_path`` the bucketed postings table is also
    written for later searches. With ``quarantine_path`` every line that is not a record is set
    aside there, with its file and the reason.
    """
    work = _work_dir(spark, "build")
    counts = _materialize(spark, pair_counts(scan_records(spark, input_path)), f"{work}/pair_counts")
    if quarantine_path:
        lines = scan_records(spark, input_path).select("line", F.col("_metadata.file_path").alias("source_file"))
        quarantine_bad_lines(lines, keep=("source_file",)).write.mode("overwrite").parquet(quarantine_path)
    postings = counts.where(F.col("object_type").isNotNull()).select("object_type", "document_id")
    index = build_index(postings)
    write_index_tsv(index, output_path)
    if postings_path:
        write_postings(postings, postings_path)
    totals = counts.agg(
        F.sum("lines").alias("total_lines"),
        F.sum("parsed_lines").alias("parsed_lines"),
        F.count_distinct("object_type").alias("total_types"),
        F.sum("instances").alias("total_pairs"),
        F.count_distinct(F.when(F.col("object_type").isNotNull(), F.col("document_id"))).alias("unique_docs"),
    ).first()
    top = (
        counts.where(F.col("object_type").isNotNull())
        .groupBy("object_type")
        .agg(F.sum("instances").alias("instances"))
        .orderBy(F.desc("instances"), "object_type")
        .limit(top_n)
        .collect()
    )
    preview = spark.read.text(output_path).select(F.split("value", "\t", 2).alias("f")).orderBy(F.col("f")[0]).limit(20)
    unexportable = unexportable_postings(postings)
    unexportable_path = f"{work}/unexportable"
    unexportable.write.mode("overwrite").parquet(unexportable_path)
    return {
        **totals.asDict(),
        "type_distribution": [tuple(r) for r in top],
        "preview": [tuple(r.f) for r in preview.collect()],
        "unexportable_postings": spark.read.parquet(unexportable_path).count(),
        "unexportable_path": unexportable_path,
        "work_dir": work,
    }


def build_object_index_with_stats_job(
    spark: SparkSession, input_path: str, output_path: str, min_confidence: float = 0.0
) -> dict:
    """Statistics build: CSV with header at ``output_path + '_with_stats'``, TSV at ``output_path``.

    Kept detections have a confidence that is not NULL, not NaN and ``>= min_confidence``.
    """
    work = _work_dir(spark, "build-stats")
    counts = _materialize(
        spark, pair_counts(scan_records(spark, input_path), min_confidence), f"{work}/pair_counts"
    ).where(F.col("instances") > 0)
    stats = index_with_stats(counts, "instances", "conf_sum")
    stats = _materialize(spark, stats, f"{work}/index_with_stats")
    write_index_stats_csv(stats, output_path.rstrip("/") + "_with_stats")
    write_index_tsv(stats, output_path)
    return {"object_types": stats.count(), "work_dir": work}


def merge_saved_index_job(spark: SparkSession, saved_index_path: str, input_path: str, output_path: str) -> dict:
    """Refresh a saved text index with new detection records; write the merged index to ``output_path``."""
    work = _work_dir(spark, "merge-index")
    counts = _materialize(spark, pair_counts(scan_records(spark, input_path)), f"{work}/pair_counts")
    built = counts.where(F.col("object_type").isNotNull()).select("object_type", "document_id")
    merged = _materialize(spark, merge_postings(read_saved_index(spark, saved_index_path), built), f"{work}/postings")
    write_index_tsv(build_index(merged), output_path)
    return {"unexportable_postings": unexportable_postings(merged).count(), "work_dir": work}


def build_word_index_job(spark: SparkSession, articles_path: str, output_path: str, postings_path: str | None = None) -> dict:
    """Word index of a Parquet table of texts (``doc_id, text``): ``word<TAB>ids`` lines at ``output_path``.

    With ``postings_path`` the word postings are also written by bucket of the word.
    """
    work = _work_dir(spark, "words")
    postings = _materialize(spark, word_postings(spark.read.parquet(articles_path)), f"{work}/postings")
    write_index_tsv(build_index(postings, "word", "doc_id"), output_path, term_col="word")
    if postings_path:
        write_postings(postings, postings_path, "word", "doc_id")
    return {"word_postings": postings.count(), "work_dir": work}
