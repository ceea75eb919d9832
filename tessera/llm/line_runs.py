"""Line dedup: delete the later copies of passages that repeat word for word across documents.

A document is a sequence of line ids, and each line begins a suffix of it. The suffixes of all
documents are sorted by prefix doubling: their ranks by the first 1, 2, 4, ... lines come from
sorting the pairs of ranks of both halves. Suffixes with the same rank are an interval of the
suffix array with a common prefix. A suffix that shares its prefix with no other can't begin a
repeated run, so only the others go on to the next doubling.

A run of any length has the ranks of its first and last power-of-two parts. Where these agree, the
runs do, and all but the first copy are deleted.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.batches import map_texts
from tessera.llm.storage import checkpointed
from tessera.llm.words import NOT_SPACE, SpanHashes, buffers, mixed

#: Words that consecutive lines must have together to count as a passage.
PASSAGE_WORDS = 50


def line_ids(texts: pa.Array, least_words: int) -> dict[str, object]:
    """The lines of each text: an id, and the ``lengths`` in lines of the shortest runs with ``least_words`` words that begin there.

    There is a run from every line on and one up to every line, unless the text has too few
    words there. The lines of a longer run are those of the shortest runs inside it. Texts without
    runs have no lines here.
    """
    data, offsets = buffers(texts)
    breaks = np.flatnonzero(data == 10) + 1
    full = np.diff(offsets) > 0
    starts = np.unique(np.concatenate([breaks[breaks < len(data)], offsets[:-1][full]]))
    # A text that ends in a line break has an empty last line, which no run needs.
    first = np.searchsorted(starts, offsets)
    lines = np.diff(first)
    ends = np.append(starts[1:], len(data))
    ends = ends - (data[ends - 1] == 10) if len(starts) else ends[:0]
    name = mixed(SpanHashes(data).of(starts, ends) + (ends - starts).astype(np.uint64))

    inside = NOT_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    begins[cuts] = inside[cuts]
    words = np.append(0, np.cumsum(begins))[np.append(starts, len(data))]
    text_start, text_end = np.repeat(first[:-1], lines), np.repeat(first[1:], lines)

    line = np.arange(len(starts))
    until = np.searchsorted(words, words[:-1] + least_words)
    since = np.searchsorted(words, words[1:] - least_words, "right") - 1
    a = np.concatenate([line[until <= text_end], since[since >= text_start]])
    b = np.concatenate([until[until <= text_end], line[since >= text_start] + 1])
    pairs = np.unique(a * (len(starts) + 1) + b)
    a, b = pairs // (len(starts) + 1), pairs % (len(starts) + 1)

    has_runs = np.diff(np.searchsorted(a, first)) > 0
    kept = np.repeat(has_runs, lines)
    runs = np.bincount(a, minlength=len(starts))[kept]
    lengths = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(runs)).astype(np.int32)), pa.array((b - a).astype(np.int32)))
    found = pa.StructArray.from_arrays([pa.array(name[kept].view(np.int64)), lengths], ["line", "lengths"])
    return {"lines": pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lines * has_runs)).astype(np.int32)), found)}


def _ranked(suffixes: DataFrame, *order: str) -> DataFrame:
    """``id, at, lengths`` and the rank by ``order`` of all suffixes that share it with others.

    Only distinct values are sorted, so a line or passage that very many suffixes begin with is one row there.
    """
    shared = suffixes.groupBy(*order).agg(F.count(F.lit(1)).alias("n")).where("n > 1").orderBy(*order)
    shared = checkpointed(shared.select(*order, F.monotonically_increasing_id().alias("_rank")))
    return checkpointed(suffixes.join(shared, [*order]).select("id", "at", "lengths", F.col("_rank").alias("rank")))


def later_copies(lines: DataFrame) -> DataFrame:
    """Runs that also begin at a smaller ``(id, at)``: ``id, start, end``, with the line after the last as ``end``.

    ``lines`` has ``id``, the line's number ``at``, its ``line`` id and the ``lengths`` of the runs to look for.
    """
    suffixes, size, found = _ranked(lines, "line"), 1, []
    place = F.struct("id", "at")
    while True:
        # Runs shorter than two parts: the first and the last part overlap and cover them.
        due = suffixes.select("id", "at", "rank", F.explode(F.filter("lengths", lambda n: n < 2 * size)).alias("length"))
        last = suffixes.select("id", F.col("at").alias("_last"), F.col("rank").alias("last_rank"))
        runs = due.withColumn("_last", F.col("at") + F.col("length") - size).join(last, ["id", "_last"])
        name = ["rank", "last_rank", "length"]
        firsts = runs.groupBy(*name).agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
        later = runs.join(firsts, name).where(place > F.col("first"))
        found.append(later.select("id", F.col("at").alias("start"), (F.col("at") + F.col("length")).alias("end")))
        longer = suffixes.withColumn("lengths", F.filter("lengths", lambda n: n >= 2 * size))
        if longer.where(F.size("lengths") > 0).isEmpty():
            return reduce(DataFrame.unionByName, found)
        after = Window.partitionBy("id").orderBy("at").rangeBetween(size, size)
        suffixes = _ranked(longer.withColumn("next", F.first("rank").over(after)).where("next is not null"), "rank", "next")
        size *= 2


def repeated_runs(docs: DataFrame, least_words: int = PASSAGE_WORDS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Lines of each document that belong to a passage found earlier.

    Earlier means in a document with a smaller id, or further up in the same one. A passage is a
    run of whole lines with ``least_words`` words or more; lines are equal if their bytes are.
    Returns the id and ``runs`` (array of first line and exclusive end, from 0, which neither
    overlap nor touch) for documents with such lines. Null and empty texts have none. Ids must be unique;
    documents without one are left out of the comparison.
    """
    lines = map_texts(docs, lambda texts: line_ids(texts, least_words), "lines array<struct<line: bigint, lengths: array<int>>>", id_column, text_column)
    lines = lines.where(F.col(id_column).isNotNull()).select(F.col(id_column).alias("id"), F.posexplode("lines").alias("at", "_line"))
    later = later_copies(checkpointed(lines.select("id", "at", "_line.*")))
    by_start = Window.partitionBy("id").orderBy("start", "end")
    reached = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    later = later.select("id", "start", "end", F.when(F.col("start") <= reached, 0).otherwise(1).alias("opens"))
    later = later.withColumn("run", F.sum("opens").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
    merged = later.groupBy("id", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return merged.groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("runs")).withColumnRenamed("id", id_column)


#: The lines in ``_lines`` without those inside one of ``_runs``.
REMAINING = """
array_join(transform(
  array_except(sequence(0L, size(_lines) - 1L), flatten(transform(_runs, r -> sequence(r.start, r.end - 1)))),
  i -> _lines[int(i)]), '\n')
"""


def without_repeated_runs(docs: DataFrame, least_words: int = PASSAGE_WORDS) -> DataFrame:
    """``docs`` with the lines that :func:`repeated_runs` finds taken out of ``text``.

    All columns stay, and so do texts without such lines, null or not.
    """
    runs = repeated_runs(docs, least_words).select(F.col("doc_id").alias("_id"), F.col("runs").alias("_runs"))
    rows = docs.select(F.struct("*").alias("_row")).join(runs, F.col("_row.doc_id") == F.col("_id"), "left")
    rows = rows.withColumn("_lines", F.when(F.col("_runs").isNotNull(), F.split("_row.text", "\n", -1)))
    text = F.expr(f"if(_runs is null, _row.text, {REMAINING})").alias("text")
    return rows.select(*[text if c == "text" else F.col(f"_row.`{c}`").alias(c) for c in docs.columns])
