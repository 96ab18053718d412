"""Vectorised scanning of whole text columns inside Spark tasks.

Arrow hands a task its texts as one run of UTF-8 bytes with offsets.  The helpers
here cut that run into bounded chunks of whole texts, find words in it and hash
any stretch of it, all as numpy array operations, so no Python code runs per word.
A NULL text is an empty one.

Stretches are hashed with a polynomial over 64-bit integers: with running sums of
``code[i] * BASE**i``, the hash of any stretch is one subtraction and one
multiplication, whatever its length.  Modulo 2**64 some long alternating patterns share their hash for any base, so
hashes that stand for a text are combined with a second polynomial modulo a prime.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Work arrays of a chunk take some hundred times its size, and a task returns little memory before it ends.
CHUNK_BYTES = 256 << 10
KEPT_POWERS = 2 << 20
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
PRIME = (1 << 31) - 1
PRIME_BASE = 1_176_340_811
SPACES = b"\t\n\x0b\x0c\r "

BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[list(SPACES)] = False
#: Digits, lower-case ASCII letters and every byte of a non-ASCII character.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True


class Chunk(NamedTuple):
    """Texts ``low`` to ``high`` of a column: their bytes, and where each begins (and ends)."""

    low: int
    high: int
    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Byte spans of words, and the index of each text's first word (one more at the end)."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Cut a text column into chunks of whole texts, of ``size`` bytes or one text each."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    if not len(column):
        return
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    low = 0
    while low < len(column):
        high = int(np.searchsorted(bounds, bounds[low] + size, "right")) - 1
        high = min(max(high, low + 1), len(column))
        yield Chunk(low, high, data[bounds[low] : bounds[high]], bounds[low : high + 1] - bounds[low])
        low = high


def sliced(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """Batches of few rows, for work that makes Python objects of texts."""
    for batch in batches:
        for low in range(0, batch.num_rows, rows):
            yield batch.slice(low, rows)


def find_words(data: np.ndarray, bounds: np.ndarray, inside: np.ndarray = NOT_SPACE) -> Words:
    """Maximal runs of the bytes marked in ``inside``; no word spans two texts."""
    member = inside[data]
    opens, closes = member.copy(), member.copy()
    opens[1:] &= ~member[:-1]
    closes[:-1] &= ~member[1:]
    cuts = bounds[(bounds > 0) & (bounds < len(data))]
    opens[cuts] = member[cuts]
    closes[cuts - 1] = member[cuts - 1]
    starts = np.flatnonzero(opens)
    return Words(starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, bounds))


_powers: dict[int, np.ndarray] = {}


def powers(base: int, count: int) -> np.ndarray:
    """``base**0 .. base**(count-1)`` modulo 2**64; kept for the next chunk."""
    known = _powers.get(base)
    if known is None or len(known) < count:
        known = np.full(max(count, CHUNK_BYTES + 2), base, np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        if count <= KEPT_POWERS:
            _powers[base] = known
    return known[:count]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread hash values evenly over 64 bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def folded(values: np.ndarray) -> np.ndarray:
    """The same values modulo ``PRIME``, at most a few above it for values below 2**62."""
    return (values & np.uint64(PRIME)) + (values >> np.uint64(31))


_prime_powers: dict[int, np.ndarray] = {}


def prime_powers(base: int, count: int) -> np.ndarray:
    """``base**0 .. base**(count-1)`` modulo ``PRIME``; kept for the next chunk."""
    known = _prime_powers.get(base, np.ones(1, np.uint64))
    while len(known) < count:
        known = np.concatenate([known, known * np.uint64(pow(base, len(known), PRIME)) % np.uint64(PRIME)])
    if len(known) <= KEPT_POWERS:
        _prime_powers[base] = known
    return known[:count]


class Hasher:
    """Hashes of any stretches of a sequence of 64-bit codes."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * powers(BASE, len(codes)), out=self.sums[1:])
        self.inverse = powers(INVERSE, len(codes) + 1)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.inverse[starts])

    @cached_property
    def prime_sums(self) -> np.ndarray:
        sums = np.zeros(len(self.codes) + 1, np.uint64)
        np.cumsum(folded((self.codes >> np.uint64(33)) * prime_powers(PRIME_BASE, len(self.codes))), out=sums[1:])
        return sums

    def contents(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Like ``spans``, for hashes that decide whether two stretches are equal."""
        rest = folded(folded(self.prime_sums[ends] - self.prime_sums[starts]))
        rest = rest * prime_powers(pow(PRIME_BASE, -1, PRIME), len(self.codes) + 1)[starts] % np.uint64(PRIME)
        return mixed(self.spans(starts, ends) ^ (rest << np.uint64(32)))

    def windows(self, width: int) -> np.ndarray:
        """The hash of the ``width`` codes from every position that has so many."""
        count = max(0, len(self.sums) - width)
        return mixed((self.sums[width:] - self.sums[:count]) * self.inverse[:count])


def word_codes(data: np.ndarray, words: Words) -> np.ndarray:
    """A 64-bit hash of each word."""
    return Hasher(BYTE_CODES[data]).contents(words.starts, words.ends)


def counted_ranges(lengths: np.ndarray) -> np.ndarray:
    """``0 .. n-1`` for each of ``lengths``, one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - lengths, lengths)


def per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum ``values`` over the stretch of each text; an empty text has 0."""
    sums = np.concatenate([np.zeros(1, values.dtype if values.dtype.kind == "f" else np.int64), np.cumsum(values)])
    return sums[first[1:]] - sums[first[:-1]]


def signed(values: np.ndarray) -> np.ndarray:
    """64-bit hashes as the signed integers that Spark stores."""
    return np.ascontiguousarray(values).view(np.int64)
