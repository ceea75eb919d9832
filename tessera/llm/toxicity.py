"""Toxicity classifier: gradient-boosted trees over dense features, with isotonic calibration.

The features say how dense insults and threats are, in the whole text and in its worst passage,
how near they stand to words that address the reader, and how much is shouted, stressed by
punctuation or spelled to get past filters. No list has the insults of all languages and groups, so
beginnings of words that toxic training texts have and clean ones lack are learned from the labels.
All documents go through the same numpy code.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.batches import map_texts
from tessera.llm.quality import BoostedTrees
from tessera.llm.words import ALPHANUMERIC, SpanHashes, buffers, places, split

#: Upper bound of the labelled documents that trees and calibration are fitted to.
TRAINING_DOCUMENTS = 20_000
#: One in so many of them calibrates the scores and grows no trees.
CALIBRATION_SHARE = 4
#: Words between an insult and an address to the reader that still belong together.
NEAR_WORDS = 6
#: The worst passage is sought among runs of so many words.
PASSAGE_WORDS = 40
#: Bytes of the beginnings of words that are learned; they hold through endings and compounds.
BEGINNINGS = (4, 5, 6, 8)
#: Training texts are dealt to so many parts. The trees see each part through what the others taught.
PARTS = 4
#: A beginning counts as if so many more texts had it, as often toxic as all texts are.
PRIOR_TEXTS = 10
#: Log-odds that a beginning must add to those of all texts to be kept.
LEAST_WEIGHT = 1.0

#: Words of contempt and abuse, in English, German, French and Spanish.
INSULTS = """
idiot idiots idiotic moron morons moronic stupid stupidity dumb dumbass imbecile cretin fool fools retard retarded
worthless pathetic loser losers trash garbage scum vermin filth filthy disgusting repulsive vile clown clowns pig pigs
coward liar parasite freak creep jerk bastard bastards bitch asshole whore slut shit bullshit crap fuck fucking fucker
dummkopf idioten trottel vollidiot dreck abschaum arschloch scheisse scheiße wertlos widerlich erbärmlich versager
imbécile crétin connard connasse salope merde ordure stupide minable dégoûtant abruti débile pourriture
imbécil estúpido estúpida idiota idiotas basura asqueroso patético inútil mierda cabrón puta escoria gilipollas
""".split()
#: Words that wish or announce harm.
THREATS = """
kill kills die dies hang strangle burn beat punish destroy exterminate hate hated töten sterben sterb verrecke hasse
tuer crève mourir déteste matar muere muérete odio
""".split()
#: Words that address the reader.
ADDRESSES = """
you your yours yourself yourselves u ur youre du dich dir dein deine deiner ihr euch euer
tu te toi ton ta tes vous votre vos tú ti tus usted ustedes vosotros vuestro
""".split()


def hashes_of(words: list[str]) -> np.ndarray:
    """Sorted hashes of single words, as :func:`split` gives them."""
    return np.unique(split(pa.array(words, pa.string()), ALPHANUMERIC).hash)


_INSULTS, _THREATS, _ADDRESSES = map(hashes_of, (INSULTS, THREATS, ADDRESSES))
#: Digits and signs that stand for letters: 0 o, 1 i, 3 e, 4 a, 5 s, 7 t, @ a, $ s, ! i.
_LETTER_FOR = np.arange(256, dtype=np.uint8)
_LETTER_FOR[list(b"013457@$!")] = list(b"oieastasi")
_IS = {name: np.isin(np.arange(256), list(chars)) for name, chars in {
    "upper": range(65, 91), "letter": [*range(65, 91), *range(97, 123), *range(128, 256)], "shout": b"!?", "sign": b"#$%&*@^~", "digit": range(48, 58), "space": (32, 9, 10, 13),
}.items()}
FEATURES = [
    "insults", "threats", "worst_passage", "any_insult", "addresses", "near_address", "disguised", "upper", "shouted_words",
    "shouts", "repeated_shouts", "signs", "letters_between_signs", "stretched_letters", "digits", "log_words", "word_length",
]


def within(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are in the sorted array ``known``."""
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def spelled_out(texts: pa.Array) -> pa.Array:
    """``texts`` with signs inside words replaced by the letters that they stand for."""
    data, offsets = buffers(texts)
    changed = data.copy()
    if len(data) > 2:
        # Only before a letter or digit: the sign that ends a sentence stays one.
        inside = np.append(ALPHANUMERIC[data[1:]], False)
        changed[inside] = _LETTER_FOR[data[inside]]
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(changed))


def features(texts: pa.Array) -> np.ndarray:
    """One row of :data:`FEATURES` per text; empty texts have zeros."""
    data, offsets = buffers(texts)
    count, size = len(texts), np.maximum(np.diff(offsets), 1)
    # Places are the same in both: signs and the letters that they stand for are one byte each.
    words, literal = split(spelled_out(texts), ALPHANUMERIC), split(texts, ALPHANUMERIC)
    total = np.maximum(words.counts, 1)
    per_text = lambda x, of: np.bincount(of, x, count)

    def rate(marked: np.ndarray) -> np.ndarray:
        """Share of the bytes of each text that are marked."""
        sums = np.append(0, np.cumsum(marked))
        return (sums[offsets[1:]] - sums[offsets[:-1]]) / size

    insult, threat, address = (within(words.hash, x) for x in (_INSULTS, _THREATS, _ADDRESSES))
    disguised = np.maximum(per_text(insult, words.text) - per_text(within(literal.hash, _INSULTS), literal.text), 0)
    bad = insult | threat
    sums = np.append(0, np.cumsum(insult))
    at = np.arange(len(insult))
    worst = np.zeros(count)
    np.maximum.at(worst, words.text, (sums[np.minimum(at + PASSAGE_WORDS, words.first[1:][words.text])] - sums[at]) / PASSAGE_WORDS)
    # Addresses among the words around each insult or threat of the same text.
    sums = np.append(0, np.cumsum(address))
    low = np.maximum(at - NEAR_WORDS, words.first[:-1][words.text])
    high = np.minimum(at + NEAR_WORDS + 1, words.first[1:][words.text])
    near = bad & (sums[high] > sums[low])
    upper = np.append(0, np.cumsum(_IS["upper"][data]))
    length = words.end - words.start
    shouted = (length > 2) & (upper[words.end] - upper[words.start] == length)
    before, after = np.append(np.uint8(32), data[:-1])[: len(data)], np.append(data[1:], np.uint8(32))[: len(data)]
    letter, shout, sign = _IS["letter"], _IS["shout"], _IS["sign"] | _IS["digit"]
    return np.column_stack([
        per_text(insult, words.text) / total, per_text(threat, words.text) / total, worst, per_text(insult, words.text) > 0,
        per_text(address, words.text) / total, per_text(near, words.text) / total, disguised / total,
        rate(_IS["upper"][data]), per_text(shouted, words.text) / total, rate(shout[data]), rate(shout[data] & shout[before]),
        rate(_IS["sign"][data]), rate(sign[data] & letter[before] & letter[after]), rate(letter[data] & (data == before) & (data == after)),
        rate(_IS["digit"][data]), np.log1p(words.counts), per_text(length, words.text) / total,
    ]).astype(np.float64)


def beginnings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the beginnings of all words, a row for each of :data:`BEGINNINGS`; which words are long enough; their texts."""
    data, start, end, first = places(texts, ALPHANUMERIC)
    hashes = SpanHashes(data, fold_case=True)
    size = np.array(BEGINNINGS)[:, None]
    found = np.stack([hashes.of(start, np.minimum(start + n, end)) for n in BEGINNINGS]).view(np.int64)
    return found, end - start >= size, np.repeat(np.arange(len(texts)), np.diff(first))


def parts(texts: pa.Array) -> np.ndarray:
    """The part of the training texts that each text belongs to; equal texts are in one part."""
    data, offsets = buffers(texts)
    return (SpanHashes(data).of(offsets[:-1], offsets[1:]) % np.uint64(PARTS)).astype(np.int64)


def distinct_beginnings(texts: pa.Array) -> dict[str, object]:
    """Per text, its part and the distinct hashes of beginnings of its words."""
    found, long, text = beginnings(texts)
    rows = np.stack([np.broadcast_to(text, found.shape)[long], found[long]])
    rows = rows[:, np.lexsort(rows[::-1])]
    rows = rows[:, np.append(True, (rows[:, 1:] != rows[:, :-1]).any(0))[: rows.shape[1]]]
    ends = np.searchsorted(rows[0], np.arange(len(texts) + 1)).astype(np.int32)
    return {"part": parts(texts), "beginnings": pa.ListArray.from_arrays(pa.array(ends), pa.array(rows[1]))}


@dataclass
class Marks:
    """Beginnings of words that toxic texts have more often, by hash, and the log-odds that each adds."""

    hash: np.ndarray
    weight: np.ndarray

    @classmethod
    def learned(cls, hashes: np.ndarray, toxic: np.ndarray, clean: np.ndarray, share: float) -> Marks:
        """From the numbers of toxic and clean texts that have each beginning; ``share`` of all texts are toxic."""
        weight = np.log((toxic + PRIOR_TEXTS * share) / (clean + PRIOR_TEXTS * (1 - share))) - np.log(share / (1 - share))
        kept = np.flatnonzero(weight >= LEAST_WEIGHT)
        kept = kept[np.argsort(hashes[kept])]
        return cls(hashes[kept], weight[kept])

    def of(self, found: np.ndarray, long: np.ndarray, text: np.ndarray, count: int) -> np.ndarray:
        """Per text, from its :func:`beginnings`: the highest weight of a word, the mean weight, and how many words have one."""
        weight = np.zeros(len(text))
        if len(self.hash):
            for hashes, usable in zip(found, long, strict=True):
                at = np.minimum(np.searchsorted(self.hash, hashes), len(self.hash) - 1)
                weight = np.maximum(weight, np.where(usable & (self.hash[at] == hashes), self.weight[at], 0))
        most = np.zeros(count)
        np.maximum.at(most, text, weight)
        per_text = lambda x: np.bincount(text, x, count)
        return np.column_stack([most, per_text(weight) / np.maximum(np.bincount(text, minlength=count), 1), np.log1p(per_text(weight > 0))])


@dataclass
class Isotonic:
    """A rising step function from scores to shares of label 1, fitted by pooling adjacent violators."""

    score: np.ndarray
    share: np.ndarray

    @classmethod
    def fitted(cls, scores: np.ndarray, labels: np.ndarray) -> Isotonic:
        steps: list[list[float]] = []  # sum of labels, rows, sum of scores
        order = np.argsort(scores, kind="stable")
        values, first = np.unique(scores[order], return_index=True)
        for value, part in zip(values, np.split(labels[order], first[1:]), strict=True):
            steps.append([float(part.sum()), len(part), value * len(part)])
            while len(steps) > 1 and steps[-2][0] * steps[-1][1] >= steps[-1][0] * steps[-2][1]:
                top = steps.pop()
                steps[-1] = [a + b for a, b in zip(steps[-1], top, strict=True)]
        ones, rows, total = np.array(steps).T
        return cls(total / rows, ones / rows)

    def calibrated(self, scores: np.ndarray) -> np.ndarray:
        """Shares at ``scores``, on straight lines between the steps."""
        return np.interp(scores, self.score, self.share)


@dataclass
class ToxicityModel:
    trees: BoostedTrees
    calibration: Isotonic | None
    marks: Marks

    def scores(self, texts: pa.Array) -> np.ndarray:
        chances = self.trees.chances(np.column_stack([features(texts), self.marks.of(*beginnings(texts), len(texts))]))
        return np.clip(self.calibration.calibrated(chances) if self.calibration else chances, 0, 1)


def learn_marks(docs: DataFrame, known: DataFrame, id_column: str, text_column: str) -> list[Marks]:
    """Marks of toxic texts for each part, learned from the other parts, and at the end those learned from all."""
    rows = map_texts(docs, distinct_beginnings, "part long, beginnings array<long>", id_column, text_column).join(known, id_column)
    counts = [F.count_if((F.col("part") == p) & (F.col("toxic") == y)).alias(f"_{y}_{p}") for y in (0, 1) for p in range(PARTS)]
    texts = np.array(rows.agg(*counts).first(), np.float64).reshape(2, PARTS)
    if not texts.sum(1).all():
        return [Marks(np.zeros(0, np.int64), np.zeros(0))] * (PARTS + 1)
    toxic, clean = (sum(F.col(f"_{y}_{p}") for p in range(PARTS)) for y in (1, 0))
    # What can't be a mark for any part, as too few of the texts that have it are toxic, stays in Spark.
    odds = float(texts[1].sum() / texts[0].sum())
    found = rows.select("part", "toxic", F.explode("beginnings").alias("hash")).groupBy("hash").agg(*counts).where((toxic > 1) & (toxic > odds * clean))
    found = found.toPandas()
    hashes, numbers = found["hash"].to_numpy(np.int64), found.drop(columns="hash").to_numpy(np.float64).reshape(-1, 2, PARTS)
    marks = []
    for left_out in range(PARTS + 1):
        used = np.arange(PARTS) != left_out
        clean_texts, toxic_texts = texts[:, used].sum(1) + 1
        clean, toxic = numbers[:, :, used].sum(2).T
        marks.append(Marks.learned(hashes, toxic, clean, toxic_texts / (clean_texts + toxic_texts)))
    return marks


def train_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> ToxicityModel:
    """Fit marks, trees and calibration to at most ``TRAINING_DOCUMENTS`` labelled documents.

    ``labels`` has the id column and ``toxic`` (1 or 0); other values, and labels without a
    document, aren't used. Documents are drawn by a hash of their id.
    """
    known = labels.where("toxic in (0, 1)").select(F.col(f"`{id_column}`"), F.col("toxic").cast("double").alias("toxic"))
    known = known.orderBy(F.xxhash64(id_column), "toxic").limit(TRAINING_DOCUMENTS)
    chosen = docs.join(F.broadcast(known.select(id_column)), id_column, "left_semi")
    marks = learn_marks(chosen, known, id_column, text_column)

    def table(texts: pa.Array) -> dict[str, object]:
        found, part = beginnings(texts), parts(texts)
        by_part = np.stack([m.of(*found, len(texts)) for m in marks[:PARTS]])
        seen = np.column_stack([features(texts), by_part[part, np.arange(len(texts))]])
        return {"features": pa.FixedSizeListArray.from_arrays(pa.array(seen.ravel()), seen.shape[1]).cast(pa.list_(pa.float64()))}

    rows = map_texts(chosen, table, "features array<double>", id_column, text_column).join(known, id_column)
    rows = rows.orderBy(F.xxhash64(id_column), "toxic", "features").toPandas()
    if rows.empty:
        return ToxicityModel(BoostedTrees(), None, marks[-1])
    x, y = np.stack(rows["features"].to_numpy()), rows["toxic"].to_numpy(np.float64)
    held = np.arange(len(y)) % CALIBRATION_SHARE == 0
    if len(np.unique(y[held])) < 2 or len(np.unique(y[~held])) < 2:
        return ToxicityModel(BoostedTrees().grow(x, y), None, marks[-1])
    trees = BoostedTrees().grow(x[~held], y[~held])
    return ToxicityModel(trees, Isotonic.fitted(trees.chances(x[held]), y[held]), marks[-1])


def score_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """How likely each document is to be toxic, by its whole text alone.

    ``labels`` is described at :func:`train_toxicity`. Returns the id and ``score`` (0 to 1) for
    every row of ``docs``, repeated rows and null ids included. A null text counts as empty.
    Without labels every score is 0.5; if all training labels are equal, scores aren't calibrated.
    """
    model = docs.sparkSession.sparkContext.broadcast(train_toxicity(docs, labels, id_column, text_column))
    return map_texts(docs, lambda texts: {"score": model.value.scores(texts)}, "score double", id_column, text_column)
