"""From raw JSON Lines to detections, record document ids and quarantined lines.

Input is any DataFrame with a string column ``line`` (one row per line of a landed file) and
whatever provenance columns the caller keeps, such as ``source_file``, ``line_no`` and
``arrived_at``. Each line is parsed once. Results are emitted through ``explode(when(...))``
rather than a ``filter`` on the parse, so Catalyst cannot copy ``from_json`` into a pushed-down
predicate and parse good lines twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import records as R
from tessera.functions.text import strip_ws

DETECTION_COLUMNS = ("object_key", "object_type", "document_id", "confidence")


def parse_lines(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per input line: ``keep..., line``, its stripped and wrapped text and its record, NULL for bad lines."""
    stripped = lines.select(*keep, "line", strip_ws(F.col("line")).alias("_s"))
    wrapped = stripped.select("*", R.wrapped(F.col("_s")).alias("_w"))
    parsed = wrapped.select("*", R.parse_wrapped(F.col("_w")).alias("_p"))
    return parsed.select(*keep, "line", "_s", "_w", R.record(F.col("_w"), F.col("_p")).alias("_r"))


def line_facts(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Per line: ``keep..., is_record, document_id, n_detections`` (NULL id for non-records)."""
    parsed = parse_lines(lines, keep)
    ok = F.col("_r").isNotNull()
    return parsed.select(
        *keep,
        ok.alias("is_record"),
        F.when(ok, R.document_id(F.col("_r"))).alias("document_id"),
        F.when(ok, F.size(R.detections(F.col("_r")))).otherwise(F.lit(0)).alias("n_detections"),
    )


def extract_detections(lines: DataFrame, keep: Sequence[str] = ("source_file", "line_no")) -> DataFrame:
    """One row per detected object: ``keep..., object_key, object_type, document_id, confidence``.

    A line counts only if it is exactly one JSON object whose ``meta`` and ``types`` are absent,
    null or objects and whose ``types`` entries are null or objects. Each entry with a truthy
    ``type`` is a detection; a repeated object key keeps its last entry. Repeated lines give
    repeated detections.
    """
    # The document is resolved once per line, not for each of its detections.
    found = parse_lines(lines, keep).select(*keep, R.document_id(F.col("_r")).alias("document_id"), F.inline(R.detections(F.col("_r"))))
    return found.select(*keep, *DETECTION_COLUMNS)


def record_document_ids(lines: DataFrame, keep: Sequence[str] = ("source_file", "line_no")) -> DataFrame:
    """One row per line that is a record: ``keep..., document_id``."""
    parsed = parse_lines(lines, keep)
    ok = F.col("_r").isNotNull()
    doc = R.document_id(F.col("_r"))
    return parsed.select(
        *keep,
        F.explode(F.when(ok, F.array(doc))).alias("document_id"),
    )


def quarantine_bad_lines(
    lines: DataFrame, keep: Sequence[str] = ("source_file", "line_no", "arrived_at")
) -> DataFrame:
    """Every line that is not a record, unchanged, with ``reason``: blank, malformed or wrong_shape."""
    parsed = parse_lines(lines, keep)
    reason = R.bad_line_reason(F.col("_s"), F.col("_w"), F.col("_r"))
    return parsed.select(
        *keep, "line", F.explode(F.when(reason.isNotNull(), F.array(reason))).alias("reason")
    )


def keep_confident(detections: DataFrame, min_confidence: float = 0.0) -> DataFrame:
    """Detections whose confidence is not NULL, not NaN and ``>= min_confidence``."""
    return detections.where(R.passes_threshold(F.col("confidence"), min_confidence))


def last_deliveries(lines: DataFrame) -> DataFrame:
    """Each line of a file (``source_file, line_no``) once, as it was delivered last.

    Among deliveries at the same time the greatest line by code point stays. Bad lines count like
    all others, and so may replace an earlier good one.
    """
    latest = lines.groupBy("source_file", "line_no").agg(F.max(F.struct("arrived_at", "line")).alias("_v"))
    return latest.select("source_file", "line_no", "_v.arrived_at", "_v.line")
