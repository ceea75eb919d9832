"""Quality classifier: gradient-boosted trees on histograms of document statistics.

Trees are grown on the driver from a bounded sample of labelled documents and flattened into
arrays. All documents are then sent down all trees together by indexing into these arrays.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.batches import map_texts
from tessera.llm.storage import checkpointed
from tessera.llm.words import NOT_SPACE, buffers, split

BINS = 64
DEPTH = 4
TREES = 60
RATE = 0.2
#: Upper bound of the labelled documents that the trees are grown from.
TRAINING_DOCUMENTS = 20_000

KINDS = {
    "upper": range(65, 91), "lower": range(97, 123), "digit": range(48, 58), "space": (32, 9), "line_break": (10,),
    "stop": b".,;:", "shout": b"!?", "symbol": b"#$%&*@^~=<>{}[]_+\\/|", "quote": b"'\"()-", "other_ascii": (*range(9), *range(11, 32), 127), "beyond_ascii": range(128, 256),
}
_KIND = np.full(256, len(KINDS), np.int64)
for _k, _bytes in enumerate(KINDS.values()):
    _KIND[list(_bytes)] = _k
STATISTICS = [*KINDS, "log_bytes", "log_words", "word_length", "distinct_words", "commonest_word", "same_as_before", "no_vowel"]
_VOWEL = np.isin(np.arange(256), list(b"aeiouyAEIOUY") + list(range(128, 256)))


def statistics(texts: pa.Array) -> dict[str, object]:
    """One array of numbers per text: shares of kinds of bytes, sizes and how much words repeat."""
    data, offsets = buffers(texts)
    size = np.diff(offsets)
    text = np.repeat(np.arange(len(texts)), size)
    width = len(KINDS) + 1
    shares = np.bincount(text * width + _KIND[data], minlength=len(texts) * width).reshape(-1, width)[:, :-1]
    shares = shares / np.maximum(size, 1)[:, None]
    words = split(texts, NOT_SPACE)
    count = np.maximum(words.counts, 1)
    of = words.text
    order = np.lexsort((words.hash, of))
    hashes, owner = words.hash[order], of[order]
    new = np.flatnonzero(np.append(True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1]))[: len(hashes)])
    runs = np.diff(np.append(new, len(hashes)))
    most = np.zeros(len(texts), np.int64)
    np.maximum.at(most, owner[new], runs)
    repeats = np.append(False, (words.hash[1:] == words.hash[:-1]) & (of[1:] == of[:-1]))[: len(of)]
    vowels = np.append(0, np.cumsum(_VOWEL[data]))
    silent = vowels[words.end] == vowels[words.start]
    per_text = lambda x: np.bincount(of, x, len(texts)) / count
    table = np.column_stack([
        shares, np.log1p(size), np.log1p(words.counts), per_text(words.end - words.start),
        np.bincount(owner[new], minlength=len(texts)) / count, most / count, per_text(repeats), per_text(silent),
    ])
    ends = np.arange(len(texts) + 1, dtype=np.int32) * table.shape[1]
    return {"statistics": pa.ListArray.from_arrays(pa.array(ends), pa.array(table.ravel()))}


@dataclass
class BoostedTrees:
    """Complete binary trees of equal depth, one after another in flat arrays."""

    start: float = 0.0
    feature: list[np.ndarray] = field(default_factory=list)
    threshold: list[np.ndarray] = field(default_factory=list)
    value: list[np.ndarray] = field(default_factory=list)

    def grow(self, rows: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        """Fit the log-odds of label 1; missing numbers aren't expected."""
        edges = [np.unique(np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1])) for x in rows.T]
        binned = np.column_stack([np.searchsorted(e, x, "left") for e, x in zip(edges, rows.T, strict=True)])
        share = (labels.sum() + 1) / (len(labels) + 2)
        self.start = float(np.log(share / (1 - share)))
        score = np.full(len(labels), self.start)
        for _ in range(TREES):
            chance = 1 / (1 + np.exp(-score))
            slope, bend = labels - chance, np.maximum(chance * (1 - chance), 1e-6)
            node = np.zeros(len(labels), np.int64)
            feature, threshold = np.zeros((1 << DEPTH) - 1, np.int64), np.full((1 << DEPTH) - 1, np.inf)
            for depth in range(DEPTH):
                first, count = (1 << depth) - 1, 1 << depth
                best = np.full(count, 1e-3)
                cut = np.full(count, BINS)
                for f in range(rows.shape[1]):
                    slot = (node - first) * BINS + binned[:, f]
                    g, h = (np.bincount(slot, x, count * BINS).reshape(count, BINS).cumsum(1) for x in (slope, bend))
                    all_g, all_h = g[:, -1:], h[:, -1:]
                    gain = g**2 / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1) - all_g**2 / (all_h + 1)
                    gain[:, len(edges[f]) :] = 0
                    at = gain.argmax(1)
                    better = gain[np.arange(count), at] > best
                    best[better] = gain[np.arange(count), at][better]
                    feature[first : first + count][better], cut[better] = f, at[better]
                    threshold[first : first + count][better] = edges[f][np.minimum(at[better], len(edges[f]) - 1)] if len(edges[f]) else np.inf
                node = 2 * node + 1 + (rows[np.arange(len(node)), feature[node]] > threshold[node])
            leaf = node - ((1 << DEPTH) - 1)
            value = RATE * np.bincount(leaf, slope, 1 << DEPTH) / (np.bincount(leaf, bend, 1 << DEPTH) + 1)
            score += value[leaf]
            self.feature.append(feature)
            self.threshold.append(threshold)
            self.value.append(value)
        return self

    def chances(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        score = np.full(len(rows), self.start)
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[node]] > threshold[node])
            score += value[node - ((1 << DEPTH) - 1)]
        return 1 / (1 + np.exp(-score))


def score_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """How likely each document is to be of good quality, by its text alone.

    ``labels`` has the id column and ``quality`` (1: good, 0: bad); rows with other values or
    without a document aren't used. At most ``TRAINING_DOCUMENTS`` of them, drawn by a hash of
    the id, train the trees. Returns the id and ``score`` (0 to 1) for every row of ``docs``; a
    null text counts as empty. Without labels every score is 0.5.
    """
    table = checkpointed(map_texts(docs, statistics, "statistics array<double>", id_column, text_column))
    known = labels.where("quality in (0, 1)").select(F.col(f"`{id_column}`"), "quality")
    known = known.orderBy(F.xxhash64(id_column), "quality").limit(TRAINING_DOCUMENTS)
    sample = table.join(known, id_column).select(id_column, "statistics", "quality").orderBy(id_column, "quality").toPandas()
    trees = BoostedTrees()
    if len(sample):
        trees.grow(np.stack(sample["statistics"].to_numpy()), sample["quality"].to_numpy(np.float64))

    id_type = table.schema[id_column].dataType.simpleString()

    def run(batches):
        for batch in batches:
            rows = batch.column("statistics").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(trees.chances(rows))], [id_column, "score"])

    return table.mapInArrow(run, f"`{id_column}` {id_type}, score double")
