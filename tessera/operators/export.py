"""Checks a postings table against what the tab-separated text index can carry back.

A type is written as one line: the type, TAB, then its ids sorted by code point and joined
with commas. A loader strips the line, splits it on TAB and splits the ids on commas. A posting
does not survive that round trip when any of these holds:

- the type contains TAB, LF or CR, or starts with white space;
- another type that starts with white space equals this type once that white space is stripped;
- the id contains a comma, TAB, LF or CR;
- the id is empty and the only id of its type;
- the id ends with white space and sorts last in its type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import ends_with_ws, lstrip_ws, starts_with_ws

_LINE_BREAKING = "[\t\n\r]"
_ID_BREAKING = "[,\t\n\r]"


def unexportable_postings(postings: DataFrame) -> DataFrame:
    """The postings ``(object_type, document_id)`` that the text index would lose or change."""
    t, d = F.col("object_type"), F.col("document_id")
    # The same filter in both uses of the postings lets Spark compute them once.
    postings = postings.where(t.isNotNull())
    per_type = postings.groupBy("object_type").agg(F.count(F.lit(1)).alias("_n"), F.max("document_id").alias("_last"))
    itself = F.struct(t.alias("object_type"), F.col("_n"), F.col("_last"), F.lit(False).alias("_shadowed"))
    nothing = F.lit(None)
    shadow = F.struct(
        lstrip_ws(t).alias("object_type"), nothing.cast("bigint").alias("_n"), nothing.cast("string").alias("_last"), F.lit(True).alias("_shadowed")
    )
    facts = (
        per_type.select(F.inline(F.when(starts_with_ws(t), F.array(itself, shadow)).otherwise(F.array(itself))))
        .groupBy("object_type")
        .agg(F.max("_n").alias("_n"), F.max("_last").alias("_last"), F.bool_or("_shadowed").alias("_shadowed"))
    )
    flagged = postings.join(facts, "object_type")
    bad = (
        t.rlike(_LINE_BREAKING)
        | starts_with_ws(t)
        | F.col("_shadowed")
        | d.rlike(_ID_BREAKING)
        | ((d == "") & (F.col("_n") == 1))
        | (ends_with_ws(d) & (d == F.col("_last")))
    )
    return flagged.where(bad).select("object_type", "document_id")
