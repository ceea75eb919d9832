"""From raw documents to token ids: the stages that prepare a training corpus, in order.

Every stage is a function of ``(spark, docs, tables_dir)``. It works on all documents that the
stage before it has kept; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.decontamination import without_benchmark_passages
from tessera.llm.language_id import in_known_languages
from tessera.llm.line_runs import without_repeated_runs
from tessera.llm.near_duplicates import near_duplicates
from tessera.llm.piece_tokenizer import encode_and_decode
from tessera.llm.storage import checkpointed, shared_folder


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents in a language that the corpus has labels for."""
    return in_known_languages(docs, docs)


def delete_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Delete passages that stand in an earlier document; documents of which nothing is left go."""
    before = docs.withColumn("_had_text", F.length("text") > 0)
    after = without_repeated_runs(before).where("not _had_text or _had_text is null or text rlike '\\\\S'")
    return after.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def one_of_equal_rows(docs: DataFrame) -> DataFrame:
    """``docs`` with only one of several equal rows; whole rows are compared only if an id is repeated."""
    if docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        return docs
    return checkpointed(docs.distinct())


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    One of several equal rows stays. Documents without an id are compared with no others and stay.
    Rows that differ must have different ids.
    """
    docs = one_of_equal_rows(docs)
    named = docs.where("doc_id is not null")
    kept = named.join(near_duplicates(named).where("kept").select("doc_id"), "doc_id", "left_semi").select(docs.columns)
    return kept.union(docs.where("doc_id is null"))


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that repeat passages of the benchmark."""
    return without_benchmark_passages(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of the remaining documents, with the text that they decode to."""
    return encode_and_decode(docs, f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")


STAGES = [
    ("language ID", identify_language),
    ("line dedup", delete_repeated_passages),
    ("MinHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("SentencePiece encoding and decoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written to the shared folder and read again."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
