"""Token counts by a finite-state transducer that is compiled from a BPE tokenizer.

After any beginning of a word, what follows depends only on the tokens that could still grow over
the last few bytes. These situations are the states. Reading a byte changes the number of tokens
by an amount that belongs to the transition, so counting tokens is adding up transitions. States
and transitions are compiled when a text first needs them, and kept by the worker.

All new words run at once, one byte per step. Long words are cut into chunks. Each chunk becomes a
map from the states that it may start from to its end state and number of tokens. A parallel scan
composes the maps of all chunks of a word, twice as many with each step.
"""

from __future__ import annotations

import json
import unicodedata
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from tokenizers.normalizers import Lowercase

from tessera.llm.batches import map_texts, ranges
from tessera.llm.pair_table import PairTable

WORD_END = "</w>"
NEVER = 1 << 30
UNKNOWN = np.iinfo(np.int32).min
CHUNK = 64
#: A worker forgets its words, or its states, when it has more than that.
REMEMBERED_WORDS = 300_000
REMEMBERED_STATES = 250_000
STRETCH = 1_000_000


def byte_names() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary: itself if printable."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


@cache
def newer_capitals() -> tuple[regex.Pattern, dict[str, str]]:
    """Capitals that the tokenizer library knows and Python's Unicode tables don't, with their small letters."""
    lower = Lowercase().normalize_str
    unknown = (c for c in map(chr, range(0x20000)) if unicodedata.category(c) == "Cn")
    found = {c: small for c in unknown if (small := lower(c)) != c}
    return regex.compile(f"[{''.join(found)}]" if found else "(?!)"), found


class CountingTransducer:
    """Counts the tokens of words for one byte-level BPE vocabulary with word ends.

    Takes the content of a ``tokenizers`` JSON file that normalises to NFC and lower case and
    splits words with one regular expression; other files are refused with ``ValueError``.
    """

    def __init__(self, file: str):
        made = json.loads(file)
        model, normal, split = made["model"], made["normalizer"], made["pre_tokenizer"]
        steps = [x["type"] for x in (normal or {}).get("normalizers", [])]
        parts = [x["type"] for x in (split or {}).get("pretokenizers", [])]
        if (steps, parts, model.get("end_of_word_suffix")) != (["NFC", "Replace", "Lowercase"], ["Split", "ByteLevel"], WORD_END):
            raise ValueError("the tokenizer needs NFC, lower case, a split pattern, bytes and word ends")
        self.words = regex.compile(split["pretokenizers"][0]["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))
        special = [regex.escape(x["content"]) for x in made["added_tokens"]]
        self.special = regex.compile("|".join(sorted(special, key=len, reverse=True)) or "(?!)")
        self.names = byte_names()
        merges = [tuple(x.split(" ")) if isinstance(x, str) else tuple(x) for x in model["merges"]]
        self.rank = {pair: k for k, pair in reversed(list(enumerate(merges)))}
        self.halves = {a + b: (a, b) for a, b in reversed(merges)}
        self.inner = {x for x in model["vocab"] if not x.endswith(WORD_END)}
        self.last = {x.removesuffix(WORD_END) for x in model["vocab"] if x.endswith(WORD_END)}
        self.begun = {x[:k] for x in self.inner | self.last for k in range(1, len(x))}
        self.stay_apart = cache(self._stay_apart)
        self.counts: dict[str, int] = {}
        self._forget()

    def _forget(self) -> None:
        """Start with only the state before a word: nothing begun, no token before, none missing."""
        self.states = {(("", None, 0),): 0}
        self.situations = list(self.states)
        self.moves = PairTable(missing=UNKNOWN)
        self.stay_apart.cache_clear()

    def _stay_apart(self, a: str, b: str) -> bool:
        """Whether merging the text of two tokens that follow each other gives these two again.

        Goes back through the merges that made them, latest first, and looks for one that
        would have joined both sides before.
        """
        limit = NEVER
        while self.rank.get((a, b), NEVER) >= limit:
            made_a, made_b = (self.rank[self.halves[x]] if x in self.halves else -1 for x in (a, b))
            if made_a < 0 and made_b < 0:
                return True
            if made_a > made_b:
                limit, a = made_a, self.halves[a][1]
            else:
                limit, b = made_b + 1, self.halves[b][0]
        return False

    def _compile(self, state: int, symbol: int) -> tuple[int, int]:
        """Next state and change of the count; symbols from 256 on are bytes that end a word."""
        name, ends = self.names[symbol % 256], symbol >= 256
        tokens, end = (self.last, WORD_END) if ends else (self.inner, "")
        situation = self.situations[state]
        token, more = next(
            (begun + name, count + 1)
            for begun, before, count in situation
            if begun + name in tokens and (before is None or self.stay_apart(before, begun + name + end))
        )
        if ends:
            return 0, more
        going = [(begun + name, before, count - more) for begun, before, count in situation if begun + name in self.begun]
        new = (*going, ("", token, 0))
        if new not in self.states:
            self.states[new] = len(self.situations)
            self.situations.append(new)
        return self.states[new], more

    def _run(self, state: np.ndarray, symbols: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """End state and token count of each chunk from its start state on."""
        state, count = state.copy(), np.zeros(len(state), np.int64)
        live = np.argsort(-length, kind="stable")
        for step in range(int(length.max(initial=0))):
            live = live[: np.searchsorted(-length[live], -step)]
            symbol = symbols[start[live] + step]
            after, more = self.moves.find(state[live], symbol)
            new = np.flatnonzero(more == UNKNOWN)
            if len(new):
                pairs = np.unique(state[live[new]] * 512 + symbol[new])
                found = np.array([self._compile(*divmod(x, 512)) for x in pairs.tolist()], np.int64)
                self.moves.add(pairs // 512, pairs % 512, *found.T)
                after, more = self.moves.find(state[live], symbol)
            state[live] = after
            count[live] += more
        return state, count

    def _chunk_maps(self, symbols: np.ndarray, start: np.ndarray, length: np.ndarray, before: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, ...]:
        """What each chunk makes of every state that it may start from.

        Chunk ``after[i]`` follows chunk ``before[i]`` somewhere; ``before`` is sorted. Returns the
        chunk, its start state, its end state and its tokens, sorted by chunk and start state. All
        chunks start from state 0, and from the end states of the chunks that they follow.
        """
        known, found = PairTable(missing=UNKNOWN), []
        chunk, state = np.arange(len(start)), np.zeros(len(start), np.int64)
        while len(chunk):
            end, count = self._run(state, symbols, start[chunk], length[chunk])
            known.add(chunk, state, end, count)
            found.append((chunk, state, end, count))
            first, stop = (np.searchsorted(before, chunk, side) for side in ("left", "right"))
            pairs = np.unique(after[ranges(first, stop - first)] << 32 | np.repeat(end, stop - first))
            chunk, state = pairs >> 32, pairs & 0xFFFFFFFF
            new = known.find(chunk, state)[1] == UNKNOWN
            chunk, state = chunk[new], state[new]
        columns = [np.concatenate(x) for x in zip(*found, strict=True)]
        order = np.lexsort((columns[1], columns[0]))
        return tuple(x[order] for x in columns)

    def _count_long(self, symbols: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Number of tokens of words of more than one chunk, whose symbols follow each other."""
        chunks = -(-size // CHUNK)
        last = np.cumsum(chunks) - 1
        length = np.full(last[-1] + 1, CHUNK)
        length[last] = size - (chunks - 1) * CHUNK
        start = np.cumsum(length) - length
        # Equal chunks have the same map, so text that repeats itself is run once.
        rows = np.full((len(length), CHUNK), -1, np.int16)
        rows[np.arange(CHUNK) < length[:, None]] = symbols
        _, sample, content = np.unique(rows.view(f"V{rows.itemsize * CHUNK}").ravel(), return_index=True, return_inverse=True)
        goes_on = np.ones(len(length), bool)
        goes_on[last] = False
        place = np.flatnonzero(goes_on)
        before, after = np.divmod(np.unique(content[place] * len(sample) + content[place + 1]), len(sample))
        chunk, state, end, count = self._chunk_maps(symbols, start[sample], length[sample], before, after)

        # Every chunk of every word gets a place for each entry of its map, which leads to a place of the next chunk.
        first = np.searchsorted(chunk, np.arange(len(sample) + 1))
        entries = np.diff(first)[content]
        offset = np.cumsum(entries) - entries
        entry, at = ranges(first[content], entries), np.repeat(np.arange(len(content)), entries)
        leads, total = np.full(len(entry) + 1, len(entry)), np.append(count[entry], 0)
        on = np.flatnonzero(goes_on[at])
        follower = content[at[on] + 1]
        leads[on] = offset[at[on] + 1] + np.searchsorted(chunk << 32 | state, follower << 32 | end[entry[on]]) - first[follower]
        # Parallel scan: after k steps each place has the composed maps of 2 ** k chunks from it on.
        for _ in range(int(chunks.max() - 1).bit_length()):
            total += total[leads]
            leads = leads[leads]
        return total[offset[last - chunks + 1]]

    def count_words(self, words: list[str]) -> np.ndarray:
        """Number of tokens of each word; none may be empty."""
        encoded = [w.encode() for w in words]
        size = np.array(list(map(len, encoded)), np.int64)
        symbols = np.frombuffer(b"".join(encoded), np.uint8).astype(np.int64)
        ends = np.cumsum(size)
        symbols[ends - 1] += 256
        counts, long = np.zeros(len(words), np.int64), size > CHUNK
        short = np.flatnonzero(~long)
        counts[short] = self._run(np.zeros(len(short), np.int64), symbols, (ends - size)[short], size[short])[1]
        if long.any():
            counts[long] = self._count_long(symbols[np.repeat(long, size)], size[long])
        return counts

    def _split(self, text: str) -> list[list[str]]:
        """Words of a text without special tokens, in stretches that end at white space."""
        out, start = [], 0
        while start < len(text):
            end = start + STRETCH
            if end < len(text):
                found = regex.compile(r"\p{White_Space}").search(text, end)
                end = found.start() if found else len(text)
            part = text[start:end]
            if not part.isascii():
                newer, small = newer_capitals()
                part = newer.sub(lambda m: small[m[0]], unicodedata.normalize("NFC", part).replace("Σ", "σ"))
            out.append(self.words.findall(part.lower()))
            start = end
        return out

    def count(self, texts: list[str]) -> list[int]:
        """Number of tokens of each text; a special token's name in a text is one token."""
        split, special = [], []
        for text in texts:
            found = len(self.special.findall(text)) if "<" in text or not self.special.pattern.startswith("<") else 0
            special.append(found)
            split.append([x for part in (self.special.split(text) if found else [text]) for x in self._split(part)])
        every = {w for stretches in split for words in stretches for w in words}
        if len(self.counts) + len(new := every - self.counts.keys()) > REMEMBERED_WORDS:
            self.counts.clear()
            new = every
        if len(self.situations) > REMEMBERED_STATES:
            self._forget()
        if new:
            new = list(new)
            self.counts.update(zip(new, self.count_words(new).tolist(), strict=True))
        known = self.counts.__getitem__
        return [n + sum(sum(map(known, words)) for words in stretches) for n, stretches in zip(special, split, strict=True)]


@lru_cache(maxsize=2)
def transducer(file: str) -> CountingTransducer:
    """The transducer of a tokenizer file's content, made once per process."""
    return CountingTransducer(file)


def count_tokens(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Number of UTF-8 bytes and tokens of every text.

    Returns the id, ``n_bytes`` and ``n_tokens``, one row per row of ``docs``; null and empty
    texts have 0 of both. The tokenizer file is read where this function is called.
    """
    with open(tokenizer_path, encoding="utf-8") as opened:
        file = docs.sparkSession.sparkContext.broadcast(opened.read())

    def counted(texts: pa.Array) -> dict[str, object]:
        return {"n_bytes": pc.binary_length(texts).cast(pa.int64()), "n_tokens": pa.array(transducer(file.value).count(texts.to_pylist()), pa.int64())}

    return map_texts(docs, counted, "n_bytes bigint, n_tokens bigint", id_column, text_column)
