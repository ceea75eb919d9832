"""Personal data by a semi-Markov conditional random field over spans of words.

Words with a digit or an at sign are candidates. The model scores whole spans of up to
``MOST_WORDS`` neighbouring candidates by how they look as a whole, and a dynamic program chooses
the boundaries and kinds of all spans of a neighbourhood together. Its weights are learned from
the documents: spans that a strict pattern or a label before them gives away teach it what else
looks like them.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.batches import map_texts

KINDS = ("email", "ip", "card", "phone", "secret")
MOST_WORDS = 4
#: Upper bound of the excerpts that the weights are learned from, and their length.
TRAINING_EXCERPTS = 3000
EXCERPT = 160
#: How much likelier than no entity a span has to be, as a logarithm.
MARGIN = 2.0

DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# The possessive digits keep a very long number from being tried again at each of its digits.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

BREAK = " \t\n\r\f\v\"'=,;<>|"
WORD = re.compile(f"[^{BREAK}]+")
NEXT = re.compile(f" (?=[^{BREAK}]*?[0-9@])[^{BREAK}]+")
TRIGGER = re.compile("[0-9@]")
LABEL = re.compile(r"(?:token|secret|passw(?:or)?d|pwd|api.?key|access.?key|private.?key)\W{0,6}$", re.IGNORECASE)
OPENING, CLOSING = "([{*#%&$~_`:!?.-/\\", ")]}*#%&$~_`:!?.-/\\"


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    values = [int(x) for x in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * x, 10)) for x in values[1::2])) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right; looks around each at sign only."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        found = DOMAIN.match(text, at + 1) if start < at else None
        if found:
            yield start, found.end()
        free = found.end() if found else at + 1
        at = text.find("@", free)


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """Start, exclusive end and kind of everything that the strict patterns match, in order."""
    out = [(a, b, "email") for a, b in emails(text)]
    for m in IP.finditer(text):
        if all(len(y := x.lstrip("0")) < 4 and int(y or 0) < 256 for x in m[0].split(".")):
            out.append((*m.span(), "ip"))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn(digits):
            out.append((*m.span(), "card"))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 9 <= sum(map(str.isdigit, m[0])) <= 15:
                out.append((*m.span(), "phone"))
    return sorted(out, key=lambda x: (x[0], KINDS.index(x[2]), x[1]))


def neighbourhoods(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of neighbouring words that have a digit or an at sign, as places of the words."""
    end = 0
    while found := TRIGGER.search(text, end):
        start = found.start()
        while start > end and text[start - 1] not in BREAK:
            start -= 1
        word = WORD.match(text, start)
        words = [word.span()]
        while word := NEXT.match(text, words[-1][1]):
            words.append((word.start() + 1, word.end()))
        yield words
        end = words[-1][1]


def trimmed(text: str, start: int, end: int) -> tuple[int, int]:
    """The span without punctuation around it; an opening bracket that closes inside stays."""
    while start < end and text[start] in OPENING and not (text[start] == "(" and ")" in text[start:end]):
        start += 1
    while end > start and text[end - 1] in CLOSING:
        end -= 1
    return start, end


def features(text: str, start: int, end: int, words: int) -> tuple[str, ...]:
    """What a span looks like as a whole."""
    span = text[start:end]
    digits = sum(map(str.isdigit, span))
    shape = re.sub(r"[0-9]+", "9", re.sub(r"[A-Za-z]+", "a", span)) if len(span) <= 64 else "long"
    shape = re.sub(r"(?:a9|9a)[a9]*", "m", shape)
    label = "labelled" if LABEL.search(text, max(0, start - 24), start) else "bare"
    return (
        "any",
        f"shape {shape}" if len(shape) <= 16 else "shape odd",
        f"digits {min(digits, 20)}",
        f"length {min(len(span) // 8, 8)} {shape[:2]}",
        f"words {words} {shape[:1]}",
        f"{label} {'long' if len(span) >= 16 else 'short'} {' ' in span}",
    )


def segments(text: str, words: list[tuple[int, int]]) -> list[list[tuple[int, int, int, tuple[str, ...]]]]:
    """For each word, the spans that end with it: number of words, start, end and features."""
    out = []
    for k in range(len(words)):
        spans = []
        for n in range(1, min(MOST_WORDS, k + 1) + 1):
            a, b = trimmed(text, words[k - n + 1][0], words[k][1])
            if a < b:
                spans.append((n, a, b, features(text, a, b, n)))
        out.append(spans)
    return out


class SpanField:
    """The weights of features for each kind; a word outside of all entities scores 0."""

    def __init__(self) -> None:
        self.weights: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(KINDS)))

    def __reduce__(self):
        return _restored, (dict(self.weights),)

    def scores(self, found: tuple[str, ...]) -> np.ndarray:
        return sum((self.weights[f] for f in found if f in self.weights), np.full(len(KINDS), -MARGIN))

    def best(self, text: str, words: list[tuple[int, int]]) -> list[tuple[int, int, str]]:
        """The likeliest way to cut a neighbourhood into entities and other words."""
        total, back = [0.0], [None]
        for k, spans in enumerate(segments(text, words), 1):
            top, choice = total[k - 1], (k - 1, None)
            for n, a, b, found in spans:
                score = self.scores(found)
                kind = int(score.argmax())
                if total[k - n] + score[kind] > top:
                    top, choice = total[k - n] + score[kind], (k - n, (a, b, KINDS[kind]))
            total.append(top)
            back.append(choice)
        out, k = [], len(words)
        while k:
            k, span = back[k]
            if span:
                out.append(span)
        return out[::-1]

    def learn(self, texts: list[str], passes: int = 4, rate: float = 0.3) -> SpanField:
        """Gradient ascent on the likelihood of the spans that patterns and labels give away."""
        cases = []
        for text in texts:
            known = {(a, b): kind for a, b, kind in pattern_spans(text)}
            for words in neighbourhoods(text):
                if len(words) <= 12:
                    spans = segments(text, words)
                    for a, b in (trimmed(text, *w) for w in words):
                        if b - a >= 16 and text[a:b].isalnum() and not text[a:b].isdigit() and LABEL.search(text, max(0, a - 24), a):
                            known[a, b] = "secret"
                    cases.append((spans, known))
        for step in range(passes):
            for spans, known in cases:
                self._climb(spans, known, rate / (1 + step))
        return self

    def _climb(self, spans: list, known: dict[tuple[int, int], str], rate: float) -> None:
        """Add the seen features and take away the expected ones, by a forward and a backward pass."""
        size = len(spans)
        score = {(k, n): self.scores(found) for k, ends in enumerate(spans, 1) for n, _, _, found in ends}
        ahead, behind = np.full(size + 1, 0.0), np.full(size + 1, 0.0)
        for k in range(1, size + 1):
            ahead[k] = np.logaddexp.reduce([ahead[k - 1], *(ahead[k - n] + np.logaddexp.reduce(score[k, n]) for n, *_ in spans[k - 1])])
        for k in range(size - 1, -1, -1):
            behind[k] = np.logaddexp.reduce([behind[k + 1], *(behind[k + n] + np.logaddexp.reduce(score[k + n, n]) for n in range(1, MOST_WORDS + 1) if (k + n, n) in score)])
        for k, ends in enumerate(spans, 1):
            for n, a, b, found in ends:
                change = -np.exp(ahead[k - n] + score[k, n] + behind[k] - ahead[size])
                if kind := known.get((a, b)):
                    change[KINDS.index(kind)] += 1
                for f in found:
                    self.weights[f] = self.weights[f] + rate * change


def _restored(weights: dict[str, np.ndarray]) -> SpanField:
    out = SpanField()
    out.weights.update(weights)
    return out


def personal_spans(text: str, field: SpanField) -> list[tuple[int, int, str]]:
    """All pattern spans, and those of the model that don't touch one of them, in order."""
    strict = pattern_spans(text)
    taken = sorted((a, b) for a, b, _ in strict)
    out, k = list(strict), 0
    for words in neighbourhoods(text):
        while k < len(taken) and taken[k][1] <= words[0][0]:
            k += 1
        near = []
        for a, b in taken[k:]:
            if a >= words[-1][1]:
                break
            near.append((a, b))
        out += [x for x in field.best(text, words) if all(b <= x[0] or a >= x[1] for a, b in near)]
    return sorted(out, key=lambda x: (x[0], KINDS.index(x[2]), x[1]))


def train_field(docs: DataFrame, text_column: str = "text") -> SpanField:
    """Learn the weights from one short excerpt of each of a bounded number of documents."""
    text = F.col(f"`{text_column}`")
    first = F.length(F.substring_index(F.translate(text, "123456789@", "0" * 10), "0", 1))
    excerpt = text.substr(F.greatest(first - EXCERPT // 2, F.lit(1)), F.lit(EXCERPT)).alias("excerpt")
    rows = docs.where(first < F.length(text)).select(excerpt).distinct().orderBy(F.xxhash64("excerpt"), "excerpt")
    return SpanField().learn([r.excerpt for r in rows.limit(TRAINING_EXCERPTS).collect()])


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Mail and network addresses, card and phone numbers and secrets in every whole text.

    Returns the id and ``spans``: array of start, exclusive end (in code points), kind and
    ``strict`` (found by a pattern, not by the model alone), in order. Null and empty texts have
    none.
    """
    field = docs.sparkSession.sparkContext.broadcast(train_field(docs, text_column))

    def find(texts: pa.Array) -> dict[str, object]:
        rows = []
        for text in texts.to_pylist():
            strict = set(pattern_spans(text))
            found = personal_spans(text, field.value)
            rows.append([{"start": a, "end": b, "kind": kind, "strict": (a, b, kind) in strict} for a, b, kind in found])
        kind = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string()), ("strict", pa.bool_())])
        return {"spans": pa.array(rows, pa.list_(kind))}

    return map_texts(docs, find, "spans array<struct<start: bigint, end: bigint, kind: string, strict: boolean>>", id_column, text_column)
