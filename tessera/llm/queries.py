"""The operators over the tables of a folder, as functions of ``(spark, tables_dir)``.

Each returns one row per document. Long results, such as token ids, spans or edited texts, are
given as SHA-256 digests, so that results of different runs can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import decontamination, language_id, licenses, line_runs, near_duplicates, personal_data, piece_tokenizer, quality, toxicity
from tessera.llm import token_counts as counts

#: Documents with more tokens don't fit into one training sequence.
SEQUENCE_TOKENS = 2048


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def drawn(parts: int, part: int) -> Column:
    """Whether a document belongs to one of several equal parts, by a checksum of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts)) == part


def piece_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """SentencePiece ids of every document, and the text they decode to."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    found = piece_tokenizer.encode_and_decode(table(spark, tables_dir, "documents"), f"{folder}/piece_bpe_32k.model")
    return found.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document, and whether they are too many for one training sequence."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    found = counts.count_tokens(table(spark, tables_dir, "documents"), f"{folder}/word_bpe_49k.json")
    return found.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates that every document is in, and the one to keep of each."""
    return near_duplicates.near_duplicates(table(spark, tables_dir, "documents"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labels; the others test it."""
    labels = table(spark, tables_dir, "labels").where(~drawn(3, 1))
    found = quality.score_quality(table(spark, tables_dir, "documents"), labels)
    return found.select("doc_id", drawn(3, 1).alias("held_out"), "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of the documents; the others test it."""
    docs = table(spark, tables_dir, "documents")
    found = language_id.identify_languages(docs, docs.where(~drawn(5, 0)))
    return found.select("doc_id", drawn(5, 0).alias("held_out"), "lang_pred", "score")


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that documents name; a template scores by how much of it is there."""
    found = licenses.scan_licenses(table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min("phrases.start").cast("bigint").alias("first_word"),
        F.array_max("phrases.start").cast("bigint").alias("last_word"),
        licenses.joined_labels(F.col("phrases.label")).alias("base_labels"),
        licenses.joined_labels(F.col("phrases.label"), F.col("templates.label")).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("templates.share"), F.lit(0.0))).alias("score"),
    )


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that repeat an earlier one."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", F.col("text").alias("before"))
    lines = lambda c: F.when(F.length(c) > 0, F.length(c) - F.length(F.translate(c, "\n", "")) + 1).otherwise(0)
    return line_runs.without_repeated_runs(docs).select(
        "doc_id", "text", lines("before").alias("n_lines"), (F.length("before") - F.length("text")).alias("n_chars_deleted")
    )


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that repeat a benchmark item, and the items."""
    found = decontamination.find_benchmark_passages(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        F.expr("aggregate(hits, 0L, (n, h) -> n + h.end - h.start)").alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: strict pattern matches by kind, and all spans."""
    found = personal_data.find_personal_data(table(spark, tables_dir, "documents"))
    joined = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    strict = "filter(spans, s -> s.strict)"
    count = [F.expr(f"bigint(size(filter(spans, s -> s.strict and s.kind = '{k}')))").alias(f"n_{k}") for k in personal_data.KINDS[:4]]
    digest = F.sha2(F.expr(joined.format(strict)).cast("binary"), 256).alias("base_sha256")
    return found.select("doc_id", *count, digest, F.expr(joined.format("spans")).alias("spans"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels; the others test it."""
    labels = table(spark, tables_dir, "labels").where(~drawn(5, 0))
    found = toxicity.score_toxicity(table(spark, tables_dir, "documents"), labels)
    return found.select("doc_id", drawn(5, 0).alias("held_out"), "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))
