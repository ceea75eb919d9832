"""A stored postings table: Parquet partitioned by a hash bucket of the term.

Writing ``bucket = pmod(xxhash64(term), n)`` as the partition column spreads a skewed
vocabulary over ``n`` folders, each sorted by term inside its files. A lookup of literal terms
adds a predicate on the bucket that Catalyst folds to constants. Partition pruning then reads
only those buckets, and the term predicate is pushed into the Parquet scan as row-group
statistics filters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64


def bucket_of(term, n_buckets: int = DEFAULT_BUCKETS):
    return F.pmod(F.xxhash64(term), F.lit(n_buckets))


def write_postings(
    postings: DataFrame,
    path: str,
    term_col: str = "object_type",
    doc_col: str = "document_id",
    n_buckets: int = DEFAULT_BUCKETS,
) -> None:
    """Replace ``path`` with the postings, partitioned by term bucket and sorted by term.

    Adaptive execution splits large buckets, so a hot term fills several tasks and files.
    """
    (
        postings.select(term_col, doc_col, bucket_of(F.col(term_col), n_buckets).alias("bucket"))
        .hint("rebalance", "bucket")
        .sortWithinPartitions("bucket", term_col, doc_col)
        .write.mode("overwrite")
        .partitionBy("bucket")
        .parquet(path)
    )


def read_postings(spark: SparkSession, path: str, term_col: str = "object_type", doc_col: str = "document_id") -> DataFrame:
    """The stored postings, without the bucket column."""
    return spark.read.parquet(path).select(term_col, doc_col)


def postings_for_terms(
    spark: SparkSession,
    path: str,
    terms: Sequence[str],
    term_col: str = "object_type",
    doc_col: str = "document_id",
    n_buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Only the postings of ``terms``, reading only the buckets that can hold them."""
    distinct_terms = sorted(set(terms))
    df = spark.read.parquet(path)
    if not distinct_terms:
        return df.select(term_col, doc_col).limit(0)
    buckets = [bucket_of(F.lit(t), n_buckets) for t in distinct_terms]
    return df.where(F.col("bucket").isin(*buckets) & F.col(term_col).isin(distinct_terms)).select(term_col, doc_col)
