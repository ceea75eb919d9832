"""Boolean search over a postings table: term, AND, OR, NOT, complement, and whole batches.

Every search is a filtered scan plus one aggregate keyed by document. Literal terms become an
``In`` predicate that reaches the Parquet scan of a stored postings table, so only matching
row groups are read. AND counts distinct matched terms per document. OR keeps any match. NOT
aggregates include and exclude flags per document in the same single pass, with no join.

A batch (``search_batch``) answers a whole table of queries in one job. Documents with all their
queried terms meet every distinct query on a term that it wants, and the join decides at once, so
matches are never shuffled, sorted or grouped. "Every indexed document" is a term too, which all
documents have, so negations take the same equi-join as everything else.

Summaries (``summarize_hits``) match whole blocks of documents (``tessera.operators.matching``). A block joins
its ids for each search, and these pieces only have to be put behind each other. All functions take the
term and document column names, so word postings use them too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.matching import match_blocks

OPS = ("term", "all", "any", "not")


def all_documents(postings: DataFrame, doc_col: str = "document_id") -> DataFrame:
    """Every document with at least one term: the universe of negative searches."""
    return postings.select(doc_col).distinct()


def search_term(postings: DataFrame, term: str, term_col: str = "object_type", doc_col: str = "document_id") -> DataFrame:
    """Documents that contain ``term`` exactly (case-sensitive, no trimming)."""
    return postings.where(F.col(term_col) == F.lit(term)).select(doc_col).distinct()


def search_any(
    postings: DataFrame, terms: Sequence[str], term_col: str = "object_type", doc_col: str = "document_id"
) -> DataFrame:
    """Documents that contain at least one of ``terms``; an empty list matches nothing."""
    distinct_terms = sorted(set(terms))
    if not distinct_terms:
        return postings.select(doc_col).limit(0)
    return postings.where(F.col(term_col).isin(distinct_terms)).select(doc_col).distinct()


def search_all(
    postings: DataFrame, terms: Sequence[str], term_col: str = "object_type", doc_col: str = "document_id"
) -> DataFrame:
    """Documents that contain every distinct term; an empty list matches nothing."""
    distinct_terms = sorted(set(terms))
    if not distinct_terms:
        return postings.select(doc_col).limit(0)
    return (
        postings.where(F.col(term_col).isin(distinct_terms))
        .groupBy(doc_col)
        .agg(F.count_distinct(term_col).alias("_k"))
        .where(F.col("_k") == len(distinct_terms))
        .select(doc_col)
    )


def search_not(
    postings: DataFrame,
    include: Sequence[str],
    exclude: Sequence[str],
    term_col: str = "object_type",
    doc_col: str = "document_id",
) -> DataFrame:
    """Documents with any ``include`` term and no ``exclude`` term.

    The include list is an OR. An empty include list starts from every indexed document, and
    an empty exclude list removes nothing.
    """
    inc = sorted(set(include))
    exc = sorted(set(exclude))
    if not inc:
        return search_complement(postings, exc, term_col, doc_col)
    t = F.col(term_col)
    flags = (
        postings.where(t.isin(inc + exc))
        .groupBy(doc_col)
        .agg(F.bool_or(t.isin(inc)).alias("_inc"), F.bool_or(t.isin(exc) if exc else F.lit(False)).alias("_exc"))
    )
    return flags.where(F.col("_inc") & ~F.col("_exc")).select(doc_col)


def search_complement(
    postings: DataFrame, exclude: Sequence[str], term_col: str = "object_type", doc_col: str = "document_id"
) -> DataFrame:
    """Every indexed document that has none of ``exclude``."""
    exc = sorted(set(exclude))
    if not exc:
        return all_documents(postings, doc_col)
    flags = postings.groupBy(doc_col).agg(F.bool_or(F.col(term_col).isin(exc)).alias("_exc"))
    return flags.where(~F.col("_exc")).select(doc_col)


def distinct_searches(queries: DataFrame, id_col: str) -> DataFrame:
    """Distinct searches with the ids of their queries: ``(_op, _inc, _exc, _ids)``."""
    empty = F.array().cast("array<string>")
    terms = lambda c: F.sort_array(F.array_distinct(F.coalesce(F.col(c), empty)))
    asked = queries.select(F.col(id_col).alias("_q"), F.col("op").alias("_op"), terms("terms").alias("_inc"), terms("exclude").alias("_exc"))
    asked = asked.withColumn("_exc", F.when(F.col("_op") == "not", F.col("_exc")).otherwise(empty))
    return asked.groupBy("_op", "_inc", "_exc").agg(F.collect_list(F.struct("_q")).alias("_ids"))


def distinct_needs(queries: DataFrame, id_col: str) -> DataFrame:
    """Distinct searches by what a document must have: ``(need, include, exclude, ids)``.

    A document answers a search if it has ``need`` of the terms ``include`` and none of ``exclude``.
    """
    op, n = F.col("_op"), F.size("_inc")
    unknown = F.raise_error(F.concat(F.lit("unknown search operator: "), F.coalesce(op, F.lit("NULL"))))
    need = (
        F.when((op == "not") & (n == 0), 0)
        .when(op == "all", F.greatest(n, F.lit(1)))
        .when(op.isin(*OPS) | (n == 0), 1)
        .otherwise(unknown.cast("int"))
    )
    searches = distinct_searches(queries, id_col).select(need.alias("need"), F.col("_inc").alias("include"), F.col("_exc").alias("exclude"), "_ids")
    return searches.groupBy("need", "include", "exclude").agg(F.flatten(F.collect_list("_ids"))["_q"].alias("ids"))


def _term_rows(searches: DataFrame) -> DataFrame:
    """Each search once per term on which documents can meet it: ``(_every, _t, _ids, _need, _inc, _exc)``.

    A document answers a search if it has ``_need`` of the terms ``_inc`` and none of ``_exc``.
    A search for all of its terms needs only the first. ``_every`` marks the term that all documents
    have, on which they meet a negation without include terms.
    """
    row = lambda every, term: F.struct(F.lit(every).alias("_every"), term.alias("_t"))
    everything = F.when((F.col("_op") == "not") & (F.size("_inc") == 0), F.array(row(True, F.lit(""))))
    met = F.when(F.col("_op") == "all", F.slice("_inc", 1, 1)).otherwise(F.col("_inc"))
    unknown = F.raise_error(F.concat(F.lit("unknown search operator: "), F.coalesce(F.col("_op"), F.lit("NULL"))))
    need = F.when(F.col("_op") == "all", F.size("_inc")).when(F.col("_op").isin(*OPS), F.lit(1)).otherwise(unknown)
    return searches.select("_ids", need.alias("_need"), "_inc", "_exc", F.inline(F.coalesce(everything, F.transform(met, lambda t: row(False, t)))))


def search_batch(
    postings: DataFrame,
    queries: DataFrame,
    id_col: str = "query_id",
    term_col: str = "object_type",
    doc_col: str = "document_id",
) -> DataFrame:
    """Answer a table of queries ``(id, op, terms, exclude)`` in one job: ``(id, document)`` rows.

    ``op`` is ``term`` (one term), ``all`` (AND), ``any`` (OR) or ``not`` (any of ``terms`` and
    none of ``exclude``; every indexed document when ``terms`` is empty). NULL arrays count as
    empty, and a search for terms with an unknown ``op`` raises.

    Searches that several queries repeat are answered once. The postings are read once, cut to
    the queried terms and gathered by document. What is shuffled grows with postings and queries,
    not with the matches: these are decided in the join, and written as they are found.
    """
    searches = distinct_searches(queries, id_col)
    rows = _term_rows(searches)
    term = ["_every", "_t"]
    queried = rows.select(*term).unionByName(searches.select(F.lit(False).alias("_every"), F.explode(F.concat("_inc", "_exc")).alias("_t"))).distinct()
    has = F.array(
        F.struct(F.lit(False).alias("_every"), F.col(term_col).alias("_t")), F.struct(F.lit(True).alias("_every"), F.lit("").alias("_t"))
    )
    # A fixed partition count: the join multiplies each posting by the searches for its term,
    # which adaptive coalescing can't see from the small postings.
    parts = int(postings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_doc = (
        postings.select(F.col(doc_col).alias("_d"), F.inline(has))
        .join(queried, term, "left_semi")
        .repartition(parts, "_d")
        .groupBy("_d")
        .agg(F.collect_set(F.struct(*term)).alias("_terms"))
        .select("_d", F.filter("_terms", lambda t: ~t["_every"])["_t"].alias("_has"), F.inline("_terms"))
    )
    # Of several wanted terms that a document has, only the first one reports it.
    found = F.array_intersect("_inc", "_has")
    wanted = (F.size("_inc") <= 1) | ((F.size(found) >= F.col("_need")) & (F.get(found, 0) == F.col("_t")))
    clean = (F.size("_exc") == 0) | (F.size(F.array_intersect("_exc", "_has")) == 0)
    answers = by_doc.join(rows.withColumnsRenamed({"_every": "_e", "_t": "_w"}), (F.col("_every") == F.col("_e")) & (F.col("_t") == F.col("_w")) & wanted & clean)
    return answers.select(F.inline("_ids"), "_d").select(F.col("_q").alias(id_col), F.col("_d").alias(doc_col))


def summarize_hits(
    postings: DataFrame,
    queries: DataFrame,
    id_col: str = "query_id",
    term_col: str = "object_type",
    doc_col: str = "document_id",
) -> DataFrame:
    """The answers of :func:`search_batch` in one row per query: ``n_documents`` and the ids sorted by code point, comma-joined.

    Queries without hits get ``0`` and the empty string. Blocks are ranges of ids, so a block joins its ids
    for a search, and the pieces only have to be put behind each other. Searches that several queries
    repeat are summarised once.
    """
    blocks = int(postings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = postings.select(F.col(doc_col).cast("string").alias("document"), F.col(term_col).alias("term")).repartitionByRange(blocks, "document")
    searches, search = distinct_needs(queries, id_col), ["need", "include", "exclude"]
    answers = match_blocks(dealt.withColumn("block", F.spark_partition_id()), searches.withColumn("ids", F.lit(None).cast("int")), blocks)
    pieces = answers.select(*search, F.struct("block", F.array_join("documents", ",").alias("text")).alias("piece"), F.size("documents").alias("n"))
    summaries = pieces.unionByName(searches, allowMissingColumns=True).groupBy(*search).agg(
        F.first("ids", ignorenulls=True).alias("ids"),
        F.coalesce(F.sum("n"), F.lit(0).cast("bigint")).alias("n_documents"),
        F.array_join(F.array_sort(F.collect_list("piece"))["text"], ",").alias("documents"),
    )
    return summaries.select(F.explode("ids").alias(id_col), "n_documents", "documents")
