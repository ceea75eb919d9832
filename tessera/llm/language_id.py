"""Language identification by a small convolutional network over bytes, trained in numpy.

Filters of several widths slide over windows of fixed length. Each filter's largest answer in a
window goes into a softmax over the languages; a text's prediction is the mean over its windows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.batches import keep_texts, map_texts, ranges
from tessera.llm.words import buffers

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 12
#: Training windows for each language, on average; languages with fewer documents give all they have.
WINDOWS_PER_LANGUAGE = 1500
#: Upper bound of all training windows.
TRAINING_WINDOWS = 20_000
UNDETERMINED = "und"
#: A text whose best language has a lower mean probability is in none of them.
LEAST_SCORE = 0.3
LETTER = r"\p{L}"


@dataclass
class ByteNetwork:
    """Filters as one table of answers per byte and offset, so that a convolution is a sum of lookups."""

    languages: list[str]
    tables: list[np.ndarray]  # per width: offset x byte x filter
    bias: np.ndarray
    weights: np.ndarray  # all filters x languages
    shift: np.ndarray

    @classmethod
    def fresh(cls, languages: list[str], seed: int = 5) -> ByteNetwork:
        random = np.random.default_rng(seed)
        tables = [(random.standard_normal((w, 256, FILTERS)) / np.sqrt(w)).astype(np.float32) for w in WIDTHS]
        count = FILTERS * len(WIDTHS)
        weights = (random.standard_normal((count, len(languages))) / np.sqrt(count)).astype(np.float32)
        return cls(languages, tables, np.zeros(count, np.float32), weights, np.zeros(len(languages), np.float32))

    def pooled(self, windows: np.ndarray, places: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """Each filter's largest answer in each window of bytes, and where it is if asked for."""
        best, where = [], []
        for table in self.tables:
            steps = windows.shape[1] - len(table) + 1
            answer = np.take(table[0], windows[:, :steps], axis=0)
            for k in range(1, len(table)):
                answer += np.take(table[k], windows[:, k : k + steps], axis=0)
            if places:
                where.append(answer.argmax(1))
            best.append(answer.max(1))
        return np.concatenate(best, 1), np.concatenate(where, 1) if places else None

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        score = np.maximum(pooled + self.bias, 0) @ self.weights + self.shift
        score = np.exp(score - score.max(1, keepdims=True))
        return score / score.sum(1, keepdims=True)

    def train(self, windows: np.ndarray, labels: np.ndarray, steps: int = 1000, size: int = 64, rate: float = 0.005, seed: int = 5) -> None:
        """Adam on the cross-entropy, with every language weighing the same."""
        random = np.random.default_rng(seed)
        weight = (1 / np.maximum(np.bincount(labels, minlength=len(self.languages)), 1))[labels]
        weight = (weight / weight.mean()).astype(np.float32)
        state = [self.weights, self.shift, self.bias, *self.tables]
        first, second = [np.zeros_like(x) for x in state], [np.zeros_like(x) for x in state]
        for step in range(1, steps + 1):
            batch = random.integers(0, len(labels), size)
            pooled, where = self.pooled(windows[batch], places=True)
            hidden = np.maximum(pooled + self.bias, 0)
            error = self.probabilities(pooled)
            error[np.arange(len(batch)), labels[batch]] -= 1
            error *= weight[batch, None] / len(batch)
            back = (error @ self.weights.T) * (hidden > 0)
            gradients = [hidden.T @ error, error.sum(0), back.sum(0), *map(np.zeros_like, self.tables)]
            rows = np.arange(len(batch))[:, None]
            for n, width in enumerate(WIDTHS):
                own = slice(n * FILTERS, (n + 1) * FILTERS)
                for offset in range(width):
                    np.add.at(gradients[3 + n][offset], (windows[batch[rows], where[:, own] + offset], np.arange(FILTERS)), back[:, own])
            for x, g, m, v in zip(state, gradients, first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                x -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)


def windows_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All windows of all texts in lower case as rows of bytes, and the text of each; the last are filled with spaces."""
    data, offsets = buffers(pc.utf8_lower(texts))
    counts = -(-np.diff(offsets) // WINDOW)
    start = np.repeat(offsets[:-1], counts) + ranges(np.zeros(len(counts), np.int64), counts) * WINDOW
    end = np.repeat(offsets[1:], counts)
    reach = start[:, None] + np.arange(WINDOW + max(WIDTHS) - 1)
    padded = np.append(data, np.uint8(32))
    return padded[np.where(reach < end[:, None], reach, len(data))], np.repeat(np.arange(len(counts)), counts)


def predicted(texts: pa.Array, network: ByteNetwork | None) -> dict[str, object]:
    """Most likely language of each text and its mean probability."""
    lettered = pc.match_substring_regex(texts, LETTER).to_numpy(zero_copy_only=False)
    names, scores = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
    if network and lettered.any():
        windows, text = windows_of(texts)
        total = np.zeros((len(texts), len(network.languages)))
        for k in range(0, len(windows), 1024):
            np.add.at(total, text[k : k + 1024], network.probabilities(network.pooled(windows[k : k + 1024])[0]))
        mean = total / np.maximum(total.sum(1, keepdims=True), 1e-9)
        names[lettered] = np.array(network.languages, object)[mean.argmax(1)][lettered]
        scores[lettered] = mean.max(1)[lettered]
    return {"lang_pred": pa.array(names, pa.string()), "score": np.clip(scores, 0, 1)}


def train_network(labelled: DataFrame, text_column: str = "text", label_column: str = "lang") -> ByteNetwork | None:
    """A network fitted to a bounded sample of windows; None without labelled text.

    One window is taken from a document, at a place that depends on its text, with as much text
    after it as the filters reach. Documents are drawn by a hash of their text, about
    ``WINDOWS_PER_LANGUAGE`` of each language and one at least. Null languages and texts without
    letters aren't used.
    """
    rows = labelled.select(F.col(f"`{label_column}`").alias("lang"), F.col(f"`{text_column}`").alias("text"))
    place = F.expr(f"1 + pmod(xxhash64(text, 1), greatest(1, length(text) - {WINDOW} + 1))")
    window = F.col("text").substr(place.cast("int"), F.lit(WINDOW + max(WIDTHS))).alias("text")
    draw = (F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003.0).alias("draw")
    rows = rows.where(F.col("lang").isNotNull() & F.col("text").rlike(LETTER)).select("lang", window, draw)
    languages = rows.groupBy("lang").agg(F.count("*").alias("documents"), F.min_by("text", "draw").alias("text"), F.min("draw").alias("draw")).toPandas()
    if languages.empty:
        return None
    counts = dict(zip(languages["lang"], languages["documents"].tolist(), strict=True))
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, WINDOWS_PER_LANGUAGE / n))])
    drawn = rows.where(F.col("draw") <= F.element_at(share, F.col("lang")))
    drawn = drawn.orderBy("draw", "lang", "text").limit(TRAINING_WINDOWS).toPandas()
    sample = pd.concat([languages[["lang", "text"]], drawn[["lang", "text"]]], ignore_index=True)
    network = ByteNetwork.fresh(sorted(counts))
    windows, text = windows_of(pa.array(sample["text"], pa.string()))
    firsts = np.searchsorted(text, np.arange(len(sample)))
    network.train(windows[firsts], np.searchsorted(network.languages, sample["lang"].to_numpy(str)))
    return network


def identify_languages(docs: DataFrame, labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Language of every whole text, learned from ``text`` and ``lang`` of ``labelled``.

    Returns the id, ``lang_pred`` (one of the learned languages) and ``score`` (0 to 1). Null
    texts and texts without letters are ``und`` with score 0, as are all if nothing is labelled.
    """
    network = docs.sparkSession.sparkContext.broadcast(train_network(labelled))
    return map_texts(docs, lambda texts: predicted(texts, network.value), "lang_pred string, score double", id_column, text_column)


def in_known_languages(docs: DataFrame, labelled: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose ``text`` is in one of the learned languages.

    Rejects null texts, texts without letters and those whose best language scores below ``least_score``.
    """
    network = docs.sparkSession.sparkContext.broadcast(train_network(labelled))

    def known(texts: pa.Array) -> np.ndarray:
        found = predicted(texts, network.value)
        return (found["score"] >= least_score) & (np.array(found["lang_pred"].to_pylist(), object) != UNDETERMINED)

    return keep_texts(docs, known)
