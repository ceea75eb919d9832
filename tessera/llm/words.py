"""Words of many texts as flat numpy arrays: places and 64-bit hashes, without Python strings."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Hashes of spans are taken modulo this Mersenne prime; remainders need only shifts and additions.
PRIME = (1 << 31) - 1
_P, _BITS = np.uint64(PRIME), np.uint64(31)
_CHUNK = 1 << 14
_random = np.random.default_rng(20)
#: Two random bases and two random numbers per byte: together they make 62-bit hashes.
_BASES = [int(x) for x in _random.integers(1 << 20, PRIME, 2)]
_OF_BYTE = _random.integers(1, PRIME, (2, 256), np.uint64)
_OF_FOLDED_BYTE = _OF_BYTE.copy()
_OF_FOLDED_BYTE[:, 65:91] = _OF_BYTE[:, 97:123]
_BASE = 0x9E3779B97F4A7C15

#: Which bytes belong to words: all but ASCII white space, or ASCII letters and digits and all of non-ASCII.
NOT_SPACE = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])
ALPHANUMERIC = np.array([48 <= b < 58 or 65 <= b < 91 or 97 <= b < 123 or b >= 128 for b in range(256)])


def smaller(x: np.ndarray) -> np.ndarray:
    """Numbers below ``2**31 + x / 2**31`` with the same remainders modulo :data:`PRIME`, in place of ``x``."""
    high = x >> _BITS
    x &= _P
    x += high
    return x


def remainder(x: np.ndarray) -> np.ndarray:
    """``x`` modulo :data:`PRIME`, for numbers below 2**62."""
    x = smaller(smaller(x.copy()))
    return x - _P * (x >= _P)


def powers(base: int, count: int, step: int = 1) -> np.ndarray:
    """``base ** (step * i)`` modulo :data:`PRIME` for ``count`` exponents."""
    out = np.ones(max(count, 1), np.uint64)
    done, factor = 1, pow(base, step, PRIME)
    while done < count:
        more = min(done, count - done)
        out[done : done + more] = remainder(out[:more] * np.uint64(pow(factor, done, PRIME)))
        done += more
    return out[:count]


_LOW = [powers(b, _CHUNK) for b in _BASES]
_LOW_INVERSE = [powers(pow(b, -1, PRIME), _CHUNK) for b in _BASES]


class SpanHashes:
    """Polynomial hashes of any span of some bytes, from the hashes of all their prefixes.

    Equal spans have equal hashes wherever they stand. Spans that differ have equal ones with a
    probability of about ``(length / 2**31) ** 2``, whatever pattern their bytes follow.
    """

    def __init__(self, data: np.ndarray, fold_case: bool = False):
        self.totals = np.zeros((2, len(data) + 1), np.uint32)
        self.high = [powers(pow(b, -1, PRIME), len(data) // _CHUNK + 1, _CHUNK) for b in _BASES]
        for total, base, low, of_byte in zip(self.totals, _BASES, _LOW, _OF_FOLDED_BYTE if fold_case else _OF_BYTE, strict=True):
            before = np.uint64(0)
            for at in range(0, len(data), _CHUNK):
                part = data[at : at + _CHUNK]
                terms = np.take(of_byte, part)
                terms *= low[: len(part)]
                sums = smaller(np.cumsum(smaller(terms)))
                sums *= np.uint64(pow(base, at, PRIME))
                sums = smaller(sums)
                sums += before
                total[at + 1 : at + 1 + len(part)] = sums = smaller(sums)
                before = sums[-1]

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """One 64-bit number for the bytes from each ``start`` to the ``end`` after it."""
        found = []
        for total, high, low in zip(self.totals, self.high, _LOW_INVERSE, strict=True):
            value = remainder(total[end].astype(np.uint64) + _P + _P - total[start])
            found.append(remainder(remainder(value * low[start % _CHUNK]) * high[start // _CHUNK]))
        return mixed(found[0] << _BITS | found[1])


def mixed(x: np.ndarray) -> np.ndarray:
    """The same hashes with all bits spread over all others."""
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, and where each one begins, with the end of the last."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """All words of the texts of one batch, in order."""

    data: np.ndarray  # UTF-8 bytes of all texts
    start: np.ndarray  # of each word in data
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray  # number of each text's first word, with the number of all words at the end

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        """Which text each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def places(texts: pa.Array, of_words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All bytes, starts and ends of words in them, and the number of each text's first word."""
    data, offsets = buffers(texts)
    inside = of_words[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    begins[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return data, start, end, np.searchsorted(start, offsets)


def split(texts: pa.Array, of_words: np.ndarray) -> Words:
    """Words of ``texts``: the longest runs of the bytes that ``of_words`` marks, without case of A-Z."""
    data, start, end, first = places(texts, of_words)
    return Words(data, start, end, SpanHashes(data, fold_case=True).of(start, end), first)


def windows(hashes: np.ndarray, start: np.ndarray, length: int) -> np.ndarray:
    """One hash for the ``length`` words from each of the given places on."""
    value = np.zeros(len(start), np.uint64)
    for k in range(length):
        value = (value + hashes[start + k]) * np.uint64(_BASE)
    return mixed(value)
