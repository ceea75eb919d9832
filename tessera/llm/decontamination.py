"""Benchmark decontamination: find passages of test items in documents by Wu-Manber search.

The patterns are runs of words of the test items, the documents are sequences of words. A table
says for each pair of adjacent words how far it stands at least from the end of any pattern, so
a cursor jumps ahead by that much. Where the distance is 0, the patterns that end in such a pair
are looked up by the hash of all their words, and the words themselves are compared.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.batches import keep_texts, map_texts, ranges
from tessera.llm.words import ALPHANUMERIC, Words, split, windows

#: Consecutive words of an item that count as a copy of it.
WINDOW = 10
#: Bytes of item text that are searched for at a time, and so sent to every worker at once.
BLOCK_BYTES = 16_000_000
SLOT_BITS = 20
#: Places that one cursor looks after.
STRETCH = 256


class Patterns:
    """Patterns of one length, prepared for the search."""

    def __init__(self, words: Words, start: np.ndarray, length: int, items: np.ndarray):
        """``start``: the first word of each pattern in ``words``; ``items``: the item it is from."""
        self.length, self.block = length, min(2, length)
        self.shift = np.full(1 << SLOT_BITS, length - self.block + 1, np.uint8)
        for k in range(self.block - 1, length):
            np.minimum.at(self.shift, self.slots(words.hash, start + k), length - 1 - k)
        order = np.argsort(whole := windows(words.hash, start, length), kind="stable")
        self.whole, index = np.unique(whole[order], return_index=True)
        self.items = np.split(items[order], index[1:])
        self.texts: list[set[bytes]] = [set() for _ in self.items]
        for k, at in zip(np.searchsorted(self.whole, whole).tolist(), start.tolist(), strict=True):
            self.texts[k].add(spelled(words, at, length))

    def slots(self, hashes: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Table places of the blocks of words that end at ``end``."""
        value = hashes[end]
        if self.block == 2:
            value = value + hashes[end - 1] * np.uint64(3)
        return (value >> np.uint64(64 - SLOT_BITS)).astype(np.int64)

    def search(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """First word of each occurrence in ``words``, and the number of its pattern."""
        begin, end = words.first[:-1] + self.length - 1, words.first[1:]
        stretches = np.maximum(0, -(-(end - begin) // STRETCH))
        at = np.repeat(begin, stretches) + ranges(np.zeros(len(begin), np.int64), stretches) * STRETCH
        stop = np.minimum(at + STRETCH, np.repeat(end, stretches))
        found = []
        while len(at):
            step = self.shift[self.slots(words.hash, at)]
            found.append(at[step == 0])
            at = at + np.maximum(step, 1)
            at, stop = at[at < stop], stop[at < stop]
        start = np.sort(np.concatenate(found or [at])) - self.length + 1
        value = windows(words.hash, start, self.length)
        pattern = np.minimum(np.searchsorted(self.whole, value), len(self.whole) - 1)
        same = self.whole[pattern] == value
        start, pattern = start[same], pattern[same]
        same = [spelled(words, a, self.length) in self.texts[p] for a, p in zip(start.tolist(), pattern.tolist(), strict=True)]
        same = np.array(same, bool)
        return start[same], pattern[same]


def spelled(words: Words, start: int, length: int) -> bytes:
    """The words themselves, in lower case, with spaces between them."""
    ends = zip(words.start[start : start + length].tolist(), words.end[start : start + length].tolist(), strict=True)
    return b" ".join(words.data[a:b].tobytes().lower() for a, b in ends)


def compiled(texts: list[str], window: int) -> list[Patterns]:
    """Patterns for all runs of ``window`` words of each text, or the whole of a shorter text."""
    words = split(pa.array(texts, pa.string()), ALPHANUMERIC)
    out = []
    lengths = np.minimum(words.counts, window)
    for length in np.unique(lengths[lengths > 0]).tolist():
        items = np.flatnonzero(lengths == length)
        places = words.counts[items] - length + 1
        out.append(Patterns(words, ranges(words.first[items], places), length, np.repeat(items, places)))
    return out


def found_in(texts: pa.Array, patterns: list[Patterns], names: list[str]) -> dict[str, object]:
    """Number of words, hit runs of words and names of occurring items of each text."""
    words = split(texts, ALPHANUMERIC)
    change = np.zeros(len(words.hash) + 1, np.int64)
    items: dict[int, set[str]] = defaultdict(set)
    for p in patterns:
        start, number = p.search(words)
        np.add.at(change, start, 1)
        np.add.at(change, start + p.length, -1)
        where = np.searchsorted(words.first, start, "right") - 1
        for text, k in set(zip(where.tolist(), number.tolist(), strict=True)):
            items[text].update(names[i] for i in p.items[k].tolist())
    hit = np.zeros(len(change) + 1, bool)
    hit[1:] = np.cumsum(change) > 0
    edges = np.flatnonzero(hit[1:] != hit[:-1])
    # A run of hit words that goes on into the next text is two runs.
    cuts = words.first[1:-1]
    cuts = np.unique(cuts[(cuts > 0) & hit[cuts] & hit[np.minimum(cuts + 1, len(hit) - 1)]])
    edges = np.sort(np.concatenate([edges, cuts, cuts]))
    starts, ends = edges[::2], edges[1::2]
    where = np.searchsorted(words.first, starts, "right") - 1
    spans = pa.StructArray.from_arrays(
        [pa.array(starts - words.first[where]), pa.array(ends - words.first[where])], ["start", "end"]
    )
    offsets = np.searchsorted(where, np.arange(len(texts) + 1)).astype(np.int32)
    return {
        "n_words": words.counts,
        "hits": pa.ListArray.from_arrays(pa.array(offsets), spans),
        "items": pa.array([sorted(items.get(k, ())) for k in range(len(texts))], pa.list_(pa.string())),
    }


def pattern_blocks(benchmark: DataFrame, window: int, block_bytes: int) -> Iterator[Broadcast]:
    """Compiled patterns and item names, about ``block_bytes`` of item text at a time; at least one block."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").alias("text"))
    items = items.where("item is not null and text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k).collect()
        yield benchmark.sparkSession.sparkContext.broadcast((compiled([r.text for r in rows], window), [r.item for r in rows]))


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    block_bytes: int = BLOCK_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Where documents repeat ``window`` consecutive words of a benchmark item.

    ``benchmark`` has ``item_id`` and ``text``. Words are runs of letters and digits, compared
    without the case of A-Z; everything outside ASCII counts as a letter. An item of fewer
    words is searched for as a whole; one without words never occurs.

    Returns per row of ``docs``: ``id_column``, ``n_words``, ``hits`` (runs of words inside
    occurrences, as array of start and exclusive end) and ``items`` (ids of the occurring items
    as sorted strings; equal ids count once). Null texts and texts without words have no hits;
    without benchmark rows nothing has. With more items than ``block_bytes`` the documents are
    searched for one block of items after another; ids must then be unique in ``docs``.
    """
    found = []
    for patterns in pattern_blocks(benchmark, window, block_bytes):
        found.append(
            map_texts(
                docs,
                lambda texts, sent=patterns: found_in(texts, *sent.value),
                "n_words bigint, hits array<struct<start: bigint, end: bigint>>, items array<string>",
                id_column,
                text_column,
            )
        )
    if len(found) == 1:
        return found[0]
    together = reduce(DataFrame.unionByName, found).groupBy(id_column)
    together = together.agg(
        F.max("n_words").alias("n_words"),
        F.sort_array(F.flatten(F.collect_list("hits"))).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )
    return together.withColumn("hits", F.expr(MERGED_HITS))


#: Sorted runs of words with those that touch or overlap made one.
MERGED_HITS = """
aggregate(hits, cast(array() as array<struct<start: bigint, end: bigint>>), (done, x) ->
  case when size(done) > 0 and element_at(done, -1).end >= x.start
       then concat(slice(done, 1, size(done) - 1),
                   array(struct(element_at(done, -1).start as start, greatest(element_at(done, -1).end, x.end) as end)))
       else concat(done, array(x)) end)
"""


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The rows of ``docs`` whose ``text`` repeats no benchmark passage, with all their columns."""
    for patterns in pattern_blocks(benchmark, window, block_bytes):
        docs = keep_texts(docs, lambda texts, sent=patterns: pc.list_value_length(found_in(texts, *sent.value)["hits"]).to_numpy() == 0)
    return docs
