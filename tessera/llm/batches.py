"""Running numpy code over the rows of a DataFrame in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text that one call of a batch function gets, unless a single text is longer.
PIECE_BYTES = 2_000_000


def pieces(batch: pa.RecordBatch, text: str, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` whose ``text`` column holds about ``limit`` bytes each."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    start, size = 0, 0
    for end, more in enumerate(sizes.tolist()):
        if size and size + more > limit:
            yield batch.slice(start, end - start)
            start, size = end, 0
        size += more
    if start < batch.num_rows:
        yield batch.slice(start)


def map_texts(
    docs: DataFrame,
    function: Callable[[pa.Array], dict[str, object]],
    schema: str,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add to each row's id the columns that ``function`` computes from an array of texts.

    Returns ``id_column`` and the columns of ``schema``, one row per row of ``docs``. A null
    text is passed on as the empty string. Other columns of ``docs`` are never read.
    """
    id_type = docs.select(id_column).schema[0].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                found = function(pc.fill_null(piece.column("text"), ""))
                names = ["id", *found]
                yield pa.RecordBatch.from_arrays([piece.column("id"), *map(as_arrow, found.values())], names)

    rows = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"))
    return rows.mapInArrow(run, f"id {id_type}, {schema}").withColumnRenamed("id", id_column)


def keep_texts(docs: DataFrame, function: Callable[[pa.Array], np.ndarray], text_column: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, for whose texts ``function`` is true."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, text_column):
                yield piece.filter(pa.array(function(pc.fill_null(piece.column(text_column), "")), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def as_arrow(values: object) -> pa.Array:
    """An Arrow array of a list or numpy array."""
    return values if isinstance(values, pa.Array) else pa.array(values)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of ``arange(start, start + length)`` for each pair."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)
