"""Periodic runs: stretches of text in which the same few words come again and again.

Every text is searched by internal pattern matching. Its words are cut into blocks of 8, 16, 32,
... words, and each block asks where it occurs next. The suffix array keeps all occurrences of a
block side by side, and a wavelet tree over it answers with the nearest one behind a given place.
Occurrences of a block that overlap by half or more form an arithmetic progression, which stands
for one periodic region; distances between occurrences, and between the ends of such regions, are
the candidate periods. A run of period ``q`` with at least three repeats always holds a block of
more than ``q / 2`` words whose copy ``q`` words on is inside the run too, so none is missed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tessera.llm.batches import map_texts, ranges
from tessera.llm.words import NOT_SPACE, mixed, places, windows

#: Shortest run, in words, and how often its period must fit into it.
LEAST_WORDS = 24
LEAST_REPEATS = 3
#: Levels of doubling below the smallest block: 2**3 words.
FIRST_LEVEL = 3


class WaveletTree:
    """Range successor over an array of distinct numbers, for many queries at once."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in reversed(range(int(values.max(initial=1)).bit_length())):
            ones = (values >> bit & 1).astype(bool)
            packed = np.zeros(len(ones) // 64 + 1, np.uint64)
            packed.view(np.uint8)[: -(-len(ones) // 8)] = np.packbits(ones, bitorder="little")
            before = np.cumsum(np.bitwise_count(packed), dtype=np.int64) - np.bitwise_count(packed)
            self.levels.append((bit, packed, before, len(ones) - int(ones.sum())))
            values = np.concatenate([values[~ones], values[ones]])

    @staticmethod
    def ones(packed: np.ndarray, before: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How many of the first ``end`` bits are set."""
        part = packed[end >> 6] & ((np.uint64(1) << (end & 63).astype(np.uint64)) - np.uint64(1))
        return before[end >> 6] + np.bitwise_count(part)

    def successor(self, low: np.ndarray, high: np.ndarray, least: np.ndarray, none: int) -> np.ndarray:
        """The smallest value that is at least ``least`` among those from ``low`` up to ``high``, or ``none``."""
        a, b, smaller = low, high, np.zeros(len(low), np.int64)
        for bit, packed, before, zeros in self.levels:
            ones_a, ones_b = self.ones(packed, before, a), self.ones(packed, before, b)
            one = (least >> bit & 1).astype(bool)
            smaller += np.where(one, (b - ones_b) - (a - ones_a), 0)
            a, b = np.where(one, zeros + ones_a, a - ones_a), np.where(one, zeros + ones_b, b - ones_b)
        # Values with more bits than the tree has are above all others.
        smaller = np.where(least >> len(self.levels) > 0, high - low, smaller)
        found = smaller < high - low
        a, b, value = np.where(found, low, 0), np.where(found, high, 1), np.zeros(len(low), np.int64)
        rank = np.where(found, smaller, 0)
        for bit, packed, before, zeros in self.levels:
            ones_a, ones_b = self.ones(packed, before, a), self.ones(packed, before, b)
            left = (b - ones_b) - (a - ones_a)
            one = rank >= left
            rank = np.where(one, rank - left, rank)
            value |= one.astype(np.int64) << bit
            a, b = np.where(one, zeros + ones_a, a - ones_a), np.where(one, zeros + ones_b, b - ones_b)
        return np.where(found, value, none)


@dataclass
class Suffixes:
    """Suffix array of some word sequences one after another, with the names of all blocks.

    Blocks of ``2**level`` words in the same sequence are equal if their names are.
    """

    array: np.ndarray
    names: list[np.ndarray]  # by level
    start: np.ndarray  # of each word's sequence
    end: np.ndarray
    blocks: np.ndarray  # place, length, and range in the array, of each aligned block that occurs again

    @classmethod
    def of(cls, words: np.ndarray, first: np.ndarray) -> Suffixes:
        """``first`` has the place of each sequence's first word, with the number of all words at the end."""
        count, lengths = len(words), np.diff(first)
        text = np.repeat(np.arange(len(lengths)), lengths)
        start, end = first[:-1][text], first[1:][text]
        array, slots = np.arange(count), np.arange(count)
        key = text * (int(words.max(initial=0)) + 1) + words
        name = np.zeros(count, np.int32)
        names, blocks, level = [], [], 0
        while True:
            order = np.argsort(key, kind="stable")
            array[slots] = array[slots][order]
            key = key[order]
            new = np.append(True, key[1:] != key[:-1])[: len(key)]
            opening = np.flatnonzero(new)
            sizes = np.diff(np.append(opening, len(key)))
            name[array[slots]] = np.repeat(slots[opening] + 1, sizes)
            names.append(name.copy())
            again = np.repeat(sizes > 1, sizes)
            low, high = slots[np.repeat(opening, sizes)][again], (slots[np.repeat(opening, sizes)] + np.repeat(sizes, sizes))[again]
            slots = slots[again]
            if not len(slots):
                break
            at = array[slots]
            if level >= FIRST_LEVEL:
                aligned = at & ((1 << level) - 1) == 0
                blocks.append(np.stack([at[aligned], np.full(aligned.sum(), 1 << level), low[aligned], high[aligned]]))
            following = at + (1 << level)
            rest = np.where(following < end[at], name[np.minimum(following, count - 1)], 0)
            key = name[at].astype(np.int64) * (count + 1) + rest
            level += 1
        return cls(array, names, start, end, np.concatenate([np.zeros((4, 0), np.int64), *blocks], axis=1))

    def forward(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words from ``a`` on equal those from ``b`` on, further down in the same sequence."""
        length, end = np.zeros(len(a), np.int64), self.end[a]
        for level in reversed(range(len(self.names))):
            inside = b + length < end
            same = inside & (self.names[level][a + length] == self.names[level][np.where(inside, b + length, 0)])
            length += same.astype(np.int64) << level
        return length

    def backward(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words before ``a`` equal those before ``b``, further down in the same sequence."""
        length, start = np.zeros(len(a), np.int64), self.start[a]
        for level in reversed(range(len(self.names))):
            next_a = a - length - (1 << level)
            inside = next_a >= start
            same = inside & (self.names[level][np.maximum(next_a, 0)] == self.names[level][np.maximum(b - length - (1 << level), 0)])
            length += same.astype(np.int64) << level
        return length

    def region(self, place: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of the longest stretch around ``place`` in which words ``period`` apart are equal."""
        return place - self.backward(place, place + period), place + period + self.forward(place, place + period)


def candidates(suffixes: Suffixes) -> tuple[np.ndarray, np.ndarray]:
    """Places of blocks, and the periods that runs around them may have."""
    tree, none = WaveletTree(suffixes.array), len(suffixes.array)
    place, length, low, high = suffixes.blocks
    found = []
    # Nearest occurrences within twice the block's length, until two are half a block apart or less.
    step, last, open_ = np.zeros(len(place), np.int64), place.copy(), np.arange(len(place))
    while len(open_):
        after = tree.successor(low[open_], high[open_], last[open_] + 1, none)
        near = (after < place[open_] + 2 * length[open_]) & (after < none)
        open_, after = open_[near], after[near]
        found.append((place[open_], after - place[open_]))
        dense = after - last[open_] <= length[open_] // 2
        step[open_[dense]] = (after - last[open_])[dense]
        last[open_] = after
        open_ = open_[~dense]
    # Where occurrences form progressions, whole periodic regions are matched by their ends.
    some = np.flatnonzero(step)
    place, length, low, high, step = place[some], length[some], low[some], high[some], step[some]
    begin, stop = suffixes.region(place, step)
    found.append((place, step))
    open_, end = np.arange(len(place)), stop
    while len(open_):
        after = tree.successor(low[open_], high[open_], end - length[open_] + 1, none)
        near = (after < place[open_] + 2 * length[open_]) & (after < none)
        open_, after = open_[near], after[near]
        start, end = suffixes.region(after, step[open_])
        found += [(place[open_], start - begin[open_]), (place[open_], end - stop[open_])]
    place, period = (np.concatenate(x) for x in zip(*found, strict=True))
    return place, period


def find_runs(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Start, length and period of every run in some word sequences, by start and period.

    ``words`` are numbers that are equal for equal words, ``first`` the place of each sequence's
    first word with the number of all words at the end. Runs don't reach into other sequences.
    """
    if not len(words):
        return np.zeros((0, 3), np.int64)
    suffixes = Suffixes.of(words, first)
    place, period = candidates(suffixes)
    fits = (period > 0) & (place + period < suffixes.end[place])
    place, period = place[fits], period[fits]
    start, end = suffixes.region(place, period)
    long = end - start >= np.maximum(LEAST_WORDS, LEAST_REPEATS * period)
    found = np.unique(np.column_stack([start, end - start, period])[long], axis=0)
    # The same stretch also has multiples of its smallest period.
    smallest = np.append(True, (found[1:, :2] != found[:-1, :2]).any(1))[: len(found)]
    found = found[smallest]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def repetitive(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Numbers of the sequences in which eight words in a row occur twice; without that there is no run."""
    size = 1 << FIRST_LEVEL
    counts = np.maximum(np.diff(first) - size + 1, 0)
    value = windows(mixed(words.astype(np.uint64) + np.uint64(1)), ranges(first[:-1], counts), size)
    bits = np.uint64(max(1, len(counts).bit_length()))
    keys = np.repeat(np.arange(len(counts), dtype=np.uint64), counts) << (np.uint64(64) - bits) | value >> bits
    keys.sort()
    return np.unique(keys[1:][keys[1:] == keys[:-1]] >> (np.uint64(64) - bits)).astype(np.int64)


def collapsed(texts: pa.Array) -> dict[str, object]:
    """Words, runs, and the words without the repeats in runs, of each text."""
    data, start, end, first = places(texts, NOT_SPACE)
    length = end - start
    letters = data[ranges(start, length)]
    names = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(start), [None, pa.py_buffer(np.append(0, np.cumsum(length))), pa.py_buffer(letters)])
    words = names.dictionary_encode().indices.to_numpy().astype(np.int64)
    some = repetitive(words, first)
    counts = np.diff(first)
    new_first = np.append(0, np.cumsum(counts[some]))
    runs = find_runs(words[ranges(first[some], counts[some])], new_first)
    text = np.searchsorted(new_first, runs[:, 0], "right") - 1
    at = runs[:, 0] - new_first[text]
    text = some[text]

    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, first[text] + at + runs[:, 2], 1)
    np.add.at(change, first[text] + at + runs[:, 1], -1)
    kept = np.cumsum(change[:-1]) == 0
    # Each kept word with a space before it, but for the first word of a text, which always stays.
    size = (length + 1)[kept]
    opens = np.zeros(len(words) + 1, bool)
    opens[first[:-1]] = True
    size -= opens[:-1][kept]
    ends = np.cumsum(size)
    joined = np.full(ends[-1] if len(ends) else 0, 32, np.uint8)
    joined[ranges(ends - length[kept], length[kept])] = data[ranges(start[kept], length[kept])]
    offsets = np.append(0, ends)[np.append(0, np.cumsum(kept))[first]]
    lists = pa.StructArray.from_arrays([pa.array(at), pa.array(runs[:, 1]), pa.array(runs[:, 2])], ["start", "length", "period"])
    return {
        "n_words": counts,
        "runs": pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)), lists),
        "collapsed": pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(joined)).cast(pa.string()),
    }


def collapse_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find stretches of every text that repeat the same words, and the text with one copy of each.

    Words are what ASCII white space separates. A run is a stretch of ``LEAST_WORDS`` words or more
    in which words ``period`` apart are equal, at least ``LEAST_REPEATS`` periods long, and which
    can't be made longer; its period is the smallest there is. Returns the id, ``n_words``, ``runs``
    (array of ``start``, ``length`` and ``period`` in words, by start and period) and ``collapsed``:
    the words joined by single spaces, without those after the first period of any run. There is
    one row per row of ``docs``, whatever its id; null, empty and blank texts have no words.
    """
    schema = "n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
    return map_texts(docs, collapsed, schema, id_column, text_column)
