"""SentencePiece BPE encoding and decoding by vectorised merge rounds.

The words of many texts are laid out in one flat array of symbols. In every round each word
merges its adjacent pair of best rank, at all places at once and leftmost first, and the array
is compacted. Words without a mergeable pair leave the array; the rounds end when it is empty.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tessera.llm.batches import map_texts, ranges
from tessera.llm.pair_table import PairTable

SPACE = "▁"
NO_RANK = np.iinfo(np.int32).max
#: Words whose ids a worker remembers between batches; it forgets them all beyond that.
REMEMBERED_WORDS = 300_000
#: Characters of one text that are split into words at a time.
STRETCH = 1_000_000


def _one_mark_per_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


codecs.register_error("one-mark-per-byte", _one_mark_per_byte)


class PieceTokenizer:
    """Encoder and decoder for one SentencePiece BPE model with byte fallback.

    Supports models with the identity normaliser and a dummy prefix, whose pieces hold the
    space mark only at their start; other models are refused with ``ValueError``.
    """

    def __init__(self, model: bytes):
        library = SentencePieceProcessor(model_proto=model)
        ids = range(library.get_piece_size())
        self.begin, self.end = library.bos_id(), library.eos_id()
        plain = [i for i in ids if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))]
        byte = {int(library.id_to_piece(i)[3:5], 16): i for i in ids if library.is_byte(i)}
        names = {library.id_to_piece(i): i for i in plain}
        if len(byte) < 256 or any(SPACE in x.lstrip(SPACE) for x in names) or library.encode(" Ａ  ") != self._bytes_of(" Ａ  ", names, byte, library):
            raise ValueError("the model needs byte fallback, an identity normaliser and a dummy prefix")

        # Symbols are piece ids; characters that only occur inside pieces get numbers above them.
        symbols = dict(names)
        for x in names:
            for c in x:
                symbols.setdefault(c, len(ids) + len(symbols))
        order = {s: r for r, s in enumerate(sorted({-library.get_score(i) for i in plain}))}
        pairs = [
            (symbols[x[:k]], symbols[x[k:]], i, order[-library.get_score(i)])
            for x, i in names.items()
            for k in range(1, len(x))
            if x[:k] in symbols and x[k:] in symbols
        ]
        self.pairs = PairTable(missing=NO_RANK)
        self.pairs.add(*np.array(pairs, np.int64).reshape(-1, 4).T)
        self.of_char = np.full(0x110000, -1, np.int32)
        for x, s in symbols.items():
            if len(x) == 1:
                self.of_char[ord(x)] = s
        self.pieces = len(ids)
        self.byte = np.array([byte[b] for b in range(256)], np.int32)

        joined = {c for x in names if len(x) > 1 for c in x}
        apart = "" if "\n" in joined else "\n"
        self.words = re.compile(f"\n+|{SPACE}+[^{SPACE}{apart}]*|[^{SPACE}{apart}]+" if apart else f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
        self.known: dict[str, bytes] = {}

        text = [b""] * len(ids)
        for x, i in names.items():
            text[i] = x.replace(SPACE, " ").encode()
        for b, i in byte.items():
            text[i] = bytes([b])
        text[library.unk_id()] = " ⁇ ".encode()
        self.text_length = np.array([len(x) for x in text], np.int64)
        self.text_start = np.cumsum(self.text_length) - self.text_length
        self.text = np.frombuffer(b"".join(text), np.uint8)
        self.drops_space = np.array([x.startswith(b" ") for x in text])
        self.drops_space[library.unk_id()] = False

        # A very long run of spaces falls into equal blocks from its left end; cut it there.
        self.block = max((len(x) for x in names if not x.strip(SPACE)), default=1)
        whole = self._encode_words([SPACE * n for n in (self.block, *range(4 * self.block, 5 * self.block))])
        parts = self._encode_words([SPACE * n for n in range(2 * self.block, 3 * self.block)])
        if any(a != whole[0] * 2 + b for a, b in zip(whole[1:], parts, strict=True)):
            self.block = 0

    @staticmethod
    def _bytes_of(text: str, names: dict, byte: dict, library: SentencePieceProcessor) -> list[int]:
        """What an identity normaliser and a dummy prefix make of ``text``, a letter between spaces."""
        before, letter, after = re.fullmatch("( *)(.)( *)", text).groups()
        inner = [names[letter]] if letter in names else [byte[b] for b in letter.encode()]
        return [names[SPACE * (len(before) + 1)], *inner, names[SPACE * len(after)]] if SPACE * 2 in names else []

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word as little-endian 32-bit integers."""
        chars = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int32)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        word = np.repeat(np.arange(len(words)), lengths)
        symbol = self.of_char[chars]
        # A character outside every piece never merges: a negative symbol keeps its code point.
        symbol = np.where(symbol < 0, -1 - chars, symbol)
        done_symbols, done_words = [], []
        merged, rank = self._pairs_at(symbol, word, np.arange(len(symbol)))
        while len(symbol):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.minimum.reduceat(rank, starts)
            sizes = np.diff(starts, append=len(word))
            live = best != NO_RANK
            if not live.all():
                keep = np.repeat(live, sizes)
                done_symbols.append(symbol[~keep])
                done_words.append(word[~keep])
                symbol, word, merged, rank = symbol[keep], word[keep], merged[keep], rank[keep]
                best, sizes = best[live], sizes[live]
                if not len(symbol):
                    break
            at = np.flatnonzero(rank == np.repeat(best, sizes))
            at = self._apart(at)
            at = self._safe(at, symbol, word, merged, rank)
            symbol[at] = merged[at]
            keep = np.ones(len(symbol), bool)
            keep[at + 1] = False
            new = at - np.arange(len(at))
            symbol, word, merged, rank = symbol[keep], word[keep], merged[keep], rank[keep]
            near = np.zeros(len(symbol), bool)
            near[new] = near[new[new > 0] - 1] = True
            changed = np.flatnonzero(near)
            merged[changed], rank[changed] = self._pairs_at(symbol, word, changed)
        symbol, word = np.concatenate(done_symbols or [symbol]), np.concatenate(done_words or [word])
        order = np.argsort(word, kind="stable")
        return self._ids(symbol[order], word[order], len(words))

    def _pairs_at(self, symbol: np.ndarray, word: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merged symbol and rank of the pairs that begin at ``at``."""
        merged, rank = np.zeros(len(at), np.int32), np.full(len(at), NO_RANK, np.int32)
        after = np.minimum(at + 1, len(symbol) - 1)
        inside = np.flatnonzero((word[at] == word[after]) & (after > at) & (symbol[at] >= 0) & (symbol[after] >= 0))
        merged[inside], rank[inside] = self.pairs.find(symbol[at[inside]], symbol[after[inside]])
        return merged, rank

    @staticmethod
    def _apart(at: np.ndarray) -> np.ndarray:
        """Of overlapping places, those that merging from the left takes."""
        run = np.flatnonzero(np.diff(at, prepend=-2) != 1)
        return at[(np.arange(len(at)) - np.repeat(run, np.diff(run, append=len(at)))) % 2 == 0]

    def _safe(self, at: np.ndarray, symbol: np.ndarray, word: np.ndarray, merged: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """Only the first place of each word where an earlier merge could change a later one."""
        first = np.diff(word[at], prepend=-1) != 0
        if first.all():
            return at
        new, threshold = merged[at], rank[at]
        after = at + 2
        ok = (after < len(symbol)) & (word[np.minimum(after, len(word) - 1)] == word[at])
        _, right = self._ranks(new, symbol[np.minimum(after, len(symbol) - 1)], ok)
        before = at - 1
        joined = np.append(False, at[1:] == at[:-1] + 2)
        left_symbol = np.where(joined, np.roll(new, 1), symbol[np.maximum(before, 0)])
        ok = (before >= 0) & (word[np.maximum(before, 0)] == word[at])
        _, left = self._ranks(left_symbol, new, ok)
        risky = (right <= threshold) | (left <= threshold)
        if not risky.any():
            return at
        number = np.cumsum(first) - 1
        return at[first | ~np.bincount(number, risky).astype(bool)[number]]

    def _ranks(self, left: np.ndarray, right: np.ndarray, where: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        merged, rank = np.zeros(len(left), np.int32), np.full(len(left), NO_RANK, np.int32)
        where = np.flatnonzero(where & (left >= 0) & (right >= 0))
        merged[where], rank[where] = self.pairs.find(left[where], right[where])
        return merged, rank

    def _ids(self, symbol: np.ndarray, word: np.ndarray, words: int) -> list[bytes]:
        """Ids of the final symbols; those that aren't pieces become their UTF-8 bytes."""
        odd = np.flatnonzero((symbol < 0) | (symbol >= self.pieces))
        if len(odd):
            char = {int(s): int(c) for c, s in zip(*self._inner_chars(), strict=True)} if (symbol >= self.pieces).any() else {}
            points = [-1 - s if s < 0 else char[s] for s in symbol[odd].tolist()]
            encoded = [chr(c).encode() for c in points]
            count = np.ones(len(symbol), np.int64)
            count[odd] = list(map(len, encoded))
            start = np.cumsum(count) - count
            symbol, word = np.repeat(symbol, count), np.repeat(word, count)
            symbol[ranges(start[odd], count[odd])] = self.byte[np.frombuffer(b"".join(encoded), np.uint8)]
        ends = (np.searchsorted(word, np.arange(words + 1)) * 4).tolist()
        data = symbol.astype("<u4").tobytes()
        return [data[a:b] for a, b in zip(ends, ends[1:], strict=False)]

    def _inner_chars(self) -> tuple[np.ndarray, np.ndarray]:
        chars = np.flatnonzero(self.of_char >= self.pieces)
        return chars, self.of_char[chars]

    def _split(self, text: str) -> Iterator[list[str]]:
        """Words of a text, in stretches; no merge crosses from one word to the next."""
        text = SPACE + text.replace(" ", SPACE)
        start = 0
        while len(text) - start > STRETCH:
            end = start + STRETCH
            while end < len(text) and not (text[end] == SPACE and text[end - 1] != SPACE):
                found = text.find(SPACE, end + (text[end] == SPACE))
                end = len(text) if found < 0 else found
            yield self.words.findall(text[start:end])
            start = end
        if start < len(text):
            yield self.words.findall(text[start:])

    def _shortened(self, word: str) -> Iterator[str]:
        """The word, with a long run of spaces before it cut into blocks."""
        run = len(word) - len(word.lstrip(SPACE))
        cut = max(0, run // self.block - 2) * self.block
        yield from [SPACE * self.block] * (cut // self.block)
        yield word[cut:]

    def encode(self, texts: list[str], ends: bool = True) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers, with begin and end ids.

        The empty text has only those two ids.
        """
        before, after = (np.array([x], "<u4").tobytes() if ends else b"" for x in (self.begin, self.end))
        long_run = SPACE * (self.block * 4)
        split = []
        for text in texts:
            stretches = list(self._split(text)) if text else []
            if self.block and long_run.replace(SPACE, " ") in text:
                stretches = [[y for w in words for y in self._shortened(w)] for words in stretches]
            split.append(stretches)
        new = list({w for stretches in split for words in stretches for w in words} - self.known.keys())
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            self.known.clear()
            new = list({w for stretches in split for words in stretches for w in words})
        if new:
            self.known.update(zip(new, self._encode_words(new), strict=True))
        ids = self.known.__getitem__
        return [b"".join([before, *(b"".join(map(ids, words)) for words in stretches), after]) for stretches in split]

    def decode(self, encoded: list[bytes]) -> list[str]:
        """Text of each sequence of ids; broken UTF-8 gives one U+FFFD per byte."""
        ids = np.frombuffer(b"".join(encoded), "<u4")
        lengths = self.text_length[ids]
        text = self.text[ranges(self.text_start[ids], lengths)].tobytes()
        ends = np.concatenate([[0], np.cumsum(lengths)])
        starts = np.concatenate([[0], np.cumsum([len(x) // 4 for x in encoded])]).astype(np.int64)
        out = []
        for a, b in zip(starts.tolist(), starts[1:].tolist(), strict=False):
            head = a  # the first id with a text loses the space that encoding put before it
            while head < b and not lengths[head]:
                head += 1
            skip = int(head < b and self.drops_space[ids[head]])
            out.append(text[ends[a] + skip : ends[b]].decode("utf-8", "one-mark-per-byte"))
        return out


@lru_cache(maxsize=2)
def tokenizer(model: bytes) -> PieceTokenizer:
    """The tokenizer of a model file's content, made once per process."""
    return PieceTokenizer(model)


def encode_and_decode(docs: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every text, and decode its ids again.

    Returns ``id_column``, ``token_ids`` (binary: unsigned 32-bit little-endian ids with begin
    and end ids) and ``decoded`` (string), one row per row of ``docs``; repeated rows stay. A
    null or empty text has only the begin and end ids and decodes to the empty string. The
    model file is read where this function is called and sent to the workers.
    """
    with open(model_path, "rb") as file:
        model = file.read()

    def both(texts: pa.Array) -> dict[str, object]:
        ids = tokenizer(model).encode(texts.to_pylist())
        return {"token_ids": ids, "decoded": tokenizer(model).decode(ids)}

    return map_texts(docs, both, "token_ids binary, decoded string", id_column, text_column)
