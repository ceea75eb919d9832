"""The tab-separated text index: reading a saved index folder and writing one.

A saved index is a folder of headerless part files with lines ``object_type<TAB>id1,id2,...``.
Loading follows the line rules of the classic searcher:

- Strip each line of white space, and skip it when it is empty or has fewer than two
  TAB-separated fields. Fields after the second are ignored.
- The first field is the type, verbatim. The second, split on commas, gives its ids, with
  empty ids kept (``a,,b`` has three) and nothing trimmed or unquoted.
- When a type occurs on several lines, only its last line counts, in file then line order.

The last line per type is found by aggregating line positions only, without the id lists. The
winning lines are then equi-joined on ``(type, position)``, so a hot type's many lines spread
over partitions. Ids are exploded only from winning lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import split_keep_empty, strip_ws


def _postings_from_lines(lines: DataFrame, order: Column) -> DataFrame:
    s = strip_ws(F.col("line"))
    fields = (
        lines.select(order.alias("_pos"), split_keep_empty(s, "\t").alias("_f"))
        .where(F.size("_f") >= 2)
        .select("_pos", F.col("_f")[0].alias("object_type"), F.col("_f")[1].alias("_ids"))
    )
    winners = fields.groupBy("object_type").agg(F.max("_pos").alias("_pos"))
    latest = fields.join(winners, ["object_type", "_pos"], "left_semi")
    ids = F.when(F.col("_ids") == "", F.array().cast("array<string>")).otherwise(split_keep_empty(F.col("_ids"), ","))
    return latest.select("object_type", F.explode(ids).alias("document_id")).distinct()


def load_saved_index(index_lines: DataFrame) -> DataFrame:
    """Postings ``(object_type, document_id)`` of a saved index given as rows of its lines.

    ``index_lines`` has ``source_file, line_no, line``: one row per line of each part file.
    A line that strips to nothing splits into one field and is skipped with the short lines.
    """
    return _postings_from_lines(index_lines, F.struct("source_file", "line_no"))


def ignored_lines(index_lines: DataFrame) -> DataFrame:
    """Lines that add no posting to the saved index, with ``reason``.

    ``blank``: nothing but white space; ``no_list``: fewer than two fields; ``replaced``: a later
    line has the same type; ``no_ids``: an empty list of ids.
    """
    s = strip_ws(F.col("line"))
    fields = index_lines.select("source_file", "line_no", "line", s.alias("_s"), split_keep_empty(s, "\t").alias("_f"))
    place = F.struct("source_file", "line_no")
    fields = fields.withColumn("_type", F.when(F.size("_f") >= 2, F.col("_f")[0]))
    last = fields.where(F.col("_type").isNotNull()).groupBy("_type").agg(F.max(place).alias("_last"))
    reason = (
        F.when(F.col("_s") == "", "blank")
        .when(F.size("_f") < 2, "no_list")
        .when(place < F.col("_last"), "replaced")
        .when(F.col("_f")[1] == "", "no_ids")
    )
    named = fields.join(last, "_type", "left").select("source_file", "line_no", "line", reason.alias("reason"))
    return named.where(F.col("reason").isNotNull())


def read_saved_index(spark: SparkSession, path: str) -> DataFrame:
    """Postings of the saved index folder at ``path``, reading every part file."""
    raw = spark.read.option("recursiveFileLookup", "true").text(path)
    order = F.struct(
        F.col("_metadata.file_path"), F.col("_metadata.file_block_start"), F.monotonically_increasing_id()
    )
    return _postings_from_lines(raw.withColumnRenamed("value", "line"), order)


def index_lines_text(index: DataFrame, term_col: str = "object_type", docs_col: str = "documents") -> DataFrame:
    """The index as single text lines ``term<TAB>documents``."""
    return index.select(F.concat(F.col(term_col), F.lit("\t"), F.col(docs_col)).alias("value"))


def write_index_tsv(index: DataFrame, path: str, term_col: str = "object_type", docs_col: str = "documents") -> None:
    """Replace the folder ``path`` with headerless ``term<TAB>documents`` lines.

    The text writer is used rather than the CSV writer, which would trim, quote or NUL-wrap
    values. Spark's commit protocol makes part files visible only when the job commits.
    """
    index_lines_text(index, term_col, docs_col).write.mode("overwrite").text(path)


def write_index_stats_csv(index_with_stats: DataFrame, path: str) -> None:
    """Replace the folder ``path`` with the four-column statistics index as CSV with a header."""
    (
        index_with_stats.select("object_type", "documents", "avg_confidence", "total_instances")
        .write.mode("overwrite")
        .option("header", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
