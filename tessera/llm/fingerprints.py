"""Document fingerprints from prefix polynomial hashes.

The prefix array of a text gives the hash of any of its spans by one subtraction, so two spans are
compared, and the longest common extension of two places is found by binary search, without
looking at the characters again. A fingerprint keeps the smallest hashes over all runs of words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.batches import pieces, ranges
from tessera.llm.words import NOT_SPACE, SpanHashes, buffers, mixed

SPAN_WORDS = 3
COORDINATES = 32
_FUNCTIONS = np.random.default_rng(88).integers(1 << 62, 1 << 63, COORDINATES, np.uint64) << np.uint64(1) | np.uint64(1)


class PrefixHashes:
    """Polynomial hashes of all prefixes of the bytes of some texts."""

    def __init__(self, texts: pa.Array):
        self.data, self.offsets = buffers(texts)
        self.hashes = SpanHashes(self.data)

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A hash of the bytes of each span; equal spans have equal hashes wherever they stand."""
        return self.hashes.of(start, end)

    def common_extension(self, start: np.ndarray, other: PrefixHashes, other_start: np.ndarray, most: np.ndarray) -> np.ndarray:
        """How many bytes from both places on are equal, at most ``most``."""
        low, high = np.zeros(len(start), np.int64), most.astype(np.int64)
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = self.spans(start, start + middle) == other.spans(other_start, other_start + middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def sketch(self) -> np.ndarray:
        """The smallest of each hash function over all runs of ``SPAN_WORDS`` words; 0 for empty texts."""
        inside = NOT_SPACE[self.data]
        cut = np.zeros(len(inside) + 1, bool)
        cut[self.offsets] = True
        begin = np.flatnonzero(inside & np.append(True, ~inside[:-1] | cut[1:-1])[: len(inside)])
        end = np.flatnonzero(inside & np.append(~inside[1:] | cut[1:-1], True)[: len(inside)]) + 1
        first = np.searchsorted(begin, self.offsets)
        count = np.diff(first)
        places = np.maximum(count - SPAN_WORDS + 1, np.minimum(count, 1))
        start = ranges(first[:-1], places)
        last = np.minimum(start + SPAN_WORDS, np.repeat(first[1:], places)) - 1
        value = mixed(self.spans(begin[start], end[last]))
        # Texts without words differ by their white space alone.
        size = np.diff(self.offsets)
        blank = np.flatnonzero((count == 0) & (size > 0))
        out = np.zeros((len(count), COORDINATES), np.uint16)
        full = np.flatnonzero(count)
        at = np.cumsum(places) - places
        alone = mixed(self.spans(self.offsets[blank], self.offsets[blank + 1]))
        for k, factor in enumerate(_FUNCTIONS):
            if len(full):
                out[full, k] = mixed(np.minimum.reduceat(value * factor, at[full])) >> np.uint64(48)
            out[blank, k] = mixed(alone * factor) >> np.uint64(48)
        return out


def fingerprints(sketch: np.ndarray) -> list[str]:
    """Sketches as hexadecimal strings."""
    return [row.tobytes().hex() for row in sketch.astype(">u2")]


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of the coordinates in which two sketches agree."""
    return (a == b).mean(1)


def compare_texts(docs: DataFrame, others: Sequence[str], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprint every text, and compare it with those in other columns of its row.

    A null text counts as empty; ids may be null or repeated. Returns, one row per row of ``docs``,
    the id, ``n_chars``, ``fingerprint`` and for each column in ``others`` its own
    ``<column>_fingerprint``, ``near_<column>`` (0 to 1: how alike the two are) and
    ``common_bytes_<column>`` (how far the texts are equal from the start on). Equal texts have equal
    fingerprints.
    """
    id_type = docs.select(id_column).schema[0].dataType.simpleString()

    def compared(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = pc.fill_null(batch.column("text"), "")
        own = PrefixHashes(texts)
        sketch, size = own.sketch(), np.diff(own.offsets)
        columns = {"id": batch.column("id"), "n_chars": pc.utf8_length(texts).cast(pa.int64()), "fingerprint": pa.array(fingerprints(sketch), pa.string())}
        for k, name in enumerate(others):
            other = PrefixHashes(pc.fill_null(batch.column(f"other{k}"), ""))
            its = other.sketch()
            most = np.minimum(size, np.diff(other.offsets))
            columns[f"{name}_fingerprint"] = pa.array(fingerprints(its), pa.string())
            columns[f"near_{name}"] = pa.array(likeness(sketch, its))
            columns[f"common_bytes_{name}"] = pa.array(own.common_extension(own.offsets[:-1], other, other.offsets[:-1], most))
        return pa.RecordBatch.from_pydict(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(compared, pieces(batch, "text"))

    rows = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"), *[F.col(f"`{c}`").alias(f"other{k}") for k, c in enumerate(others)])
    schema = f"id {id_type}, n_chars bigint, fingerprint string" + "".join(f", `{c}_fingerprint` string, `near_{c}` double, `common_bytes_{c}` bigint" for c in others)
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_column)
