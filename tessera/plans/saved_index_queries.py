"""Queries over a saved text index and typed search commands, each of ``(spark, tables_dir)``.

``index_lines`` holds one row per line of the saved index's part files (``source_file,
line_no, line``). ``search_commands`` holds the commands typed at the search prompt
(``command_id, session_id, issued_at, command``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import commands, index, search, stats
from tessera.operators.document_store import document_store, search_all_stored, write_by_document
from tessera.plans.detection_queries import _detections, _postings
from tessera.plans.incremental_queries import new_store
from tessera.sources.index_text import ignored_lines
from tessera.sources.index_text import load_saved_index as _load
from tessera.sources.postings_store import postings_for_terms, write_postings
from tessera.sources.tables import read_table


def _saved(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load(read_table(spark, tables_dir, "index_lines"))


def _commands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "search_commands")


def load_saved_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings (object_type, document_id) of the saved index, last line per type winning."""
    return _saved(spark, tables_dir)


def search_saved_index_term(spark: SparkSession, tables_dir: str, term: str = "person") -> DataFrame:
    """Documents listed for ``person`` in the saved index."""
    return search.search_term(_saved(spark, tables_dir), term)


def search_saved_index_and(spark: SparkSession, tables_dir: str, terms=("person", "car")) -> DataFrame:
    """Documents listed for both person and car."""
    return search.search_all(_saved(spark, tables_dir), list(terms))


def search_saved_index_or(spark: SparkSession, tables_dir: str, terms=("door", "dumpster", "ghost")) -> DataFrame:
    """Documents listed for any of door, dumpster, ghost."""
    return search.search_any(_saved(spark, tables_dir), list(terms))


def search_saved_index_not(spark: SparkSession, tables_dir: str, include=(), exclude=("person", "car")) -> DataFrame:
    """Saved-index documents listed for neither person nor car."""
    return search.search_not(_saved(spark, tables_dir), list(include), list(exclude))


def saved_index_all_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document listed in the saved index."""
    return search.all_documents(_saved(spark, tables_dir))


def saved_index_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of types, of documents, and documents per type, of the saved index."""
    return stats.saved_index_stats(_saved(spark, tables_dir))


def list_saved_index_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved index's vocabulary, ascending."""
    return stats.list_types(_saved(spark, tables_dir))


def saved_index_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents per type in the saved index, most frequent first."""
    return stats.document_frequency(_saved(spark, tables_dir))


def compare_saved_and_built_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings held by only one of the saved index and a rebuild from the detection lines."""
    return index.compare_postings(_saved(spark, tables_dir), _postings(spark, tables_dir))


def merge_saved_index_with_new_detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved index refreshed with the detection records: per type, the union of its ids."""
    return index.build_index(index.merge_postings(_saved(spark, tables_dir), _postings(spark, tables_dir)))


def run_search_commands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every typed search answered against the saved index: (command_id, document_id)."""
    return commands.run_search_commands(_saved(spark, tables_dir), _commands(spark, tables_dir))


def saved_index_command_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per recognised search over the saved index: hit count and sorted ids."""
    queries = commands.search_queries(_commands(spark, tables_dir))
    return search.summarize_hits(_saved(spark, tables_dir), queries, id_col="command_id")


def unrecognised_command_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed commands that the search prompt doesn't recognise."""
    return commands.unrecognised_commands(_commands(spark, tables_dir))


def suggest_search_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For searched terms that the saved index lacks, its types spelled most like them."""
    return commands.suggest_terms(_saved(spark, tables_dir), _commands(spark, tables_dir))


def saved_index_ignored_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the saved index that a search never uses, with the reason."""
    return ignored_lines(read_table(spark, tables_dir, "index_lines"))


def stored_postings_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two searches answered from a postings store written once: truck, and car with dog."""
    path = new_store(spark, "postings-lookup")
    write_postings(_postings(spark, tables_dir), path)
    term = search.search_term(postings_for_terms(spark, path, ["truck"]), "truck")
    both = search.search_all(postings_for_terms(spark, path, ["car", "dog"]), ["car", "dog", "car"])
    return term.select(F.lit("term").alias("search"), "document_id").unionByName(both.select(F.lit("all").alias("search"), "document_id"))


def search_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every typed search answered against the postings built from the detection lines."""
    return commands.run_search_commands(_postings(spark, tables_dir), _commands(spark, tables_dir))


def search_hit_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per recognised search over the built postings: hit count and sorted ids."""
    queries = commands.search_queries(_commands(spark, tables_dir))
    return search.summarize_hits(_postings(spark, tables_dir), queries, id_col="command_id")


def stored_rare_type_search(spark: SparkSession, tables_dir: str, terms=("person", "forklift", "car")) -> DataFrame:
    """Documents with a person, a forklift and a car, from postings stored by document."""
    store = document_store(spark, new_store(spark, "by-document"))
    write_by_document(store, _postings(spark, tables_dir))
    return search_all_stored(store, terms)


def ranked_object_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per typed search, the ten documents that show the searched types with the highest confidence."""
    return commands.rank_hits(_detections(spark, tables_dir), _commands(spark, tables_dir))


def confident_search_batch(spark: SparkSession, tables_dir: str, min_confidence: float = 0.5) -> DataFrame:
    """Every typed search answered against the postings of confident detections only."""
    confident = index.confident_postings(_detections(spark, tables_dir), min_confidence)
    return commands.run_search_commands(confident, _commands(spark, tables_dir))


# Reference SQL (DuckDB dialect) stating what the saved-index queries return, over views named
# after the tables. White space is the set of Python's str.isspace().
_WS = r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

SAVED_POSTINGS_SQL = rf"""
WITH split_lines AS (
  SELECT source_file, line_no,
         string_split(regexp_replace(line, '^{_WS}+|{_WS}+$', '', 'g'), chr(9)) AS f
  FROM index_lines),
fields AS (
  SELECT source_file, line_no, f[1] AS object_type, f[2] AS ids FROM split_lines WHERE len(f) >= 2),
latest AS (
  SELECT object_type, ids,
         row_number() OVER (PARTITION BY object_type ORDER BY source_file DESC, line_no DESC) AS rn
  FROM fields)
SELECT DISTINCT object_type,
       unnest(CASE WHEN ids = '' THEN []::VARCHAR[] ELSE string_split(ids, ',') END) AS document_id
FROM latest WHERE rn = 1
"""

SAVED_TERM_PERSON_SQL = f"WITH sp AS ({SAVED_POSTINGS_SQL}) SELECT document_id FROM sp WHERE object_type = 'person'"

SAVED_AND_PERSON_CAR_SQL = f"""
WITH sp AS ({SAVED_POSTINGS_SQL})
SELECT document_id FROM sp WHERE object_type IN ('person', 'car')
GROUP BY document_id HAVING count(DISTINCT object_type) = 2
"""

SAVED_OR_DOOR_DUMPSTER_GHOST_SQL = f"""
WITH sp AS ({SAVED_POSTINGS_SQL})
SELECT DISTINCT document_id FROM sp WHERE object_type IN ('door', 'dumpster', 'ghost')
"""

SAVED_NOT_PERSON_CAR_SQL = f"""
WITH sp AS ({SAVED_POSTINGS_SQL})
SELECT document_id FROM sp GROUP BY document_id
HAVING NOT bool_or(object_type IN ('person', 'car'))
"""

SAVED_ALL_DOCUMENTS_SQL = f"WITH sp AS ({SAVED_POSTINGS_SQL}) SELECT DISTINCT document_id FROM sp"

SAVED_TYPES_SQL = f"WITH sp AS ({SAVED_POSTINGS_SQL}) SELECT DISTINCT object_type FROM sp"

SAVED_DOCUMENT_FREQUENCY_SQL = f"""
WITH sp AS ({SAVED_POSTINGS_SQL}) SELECT object_type, count(*) AS n_documents FROM sp GROUP BY object_type
"""
