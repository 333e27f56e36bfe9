"""Words of whole text columns as 64-bit hashes, computed per Arrow batch in numpy.

A word is a maximal run of bytes other than space and the control characters
9 to 13. Its hash is a polynomial over its bytes with a fixed random code per
byte value, so all words of a batch are hashed in a few array passes instead
of one Python call per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BLOCK = 1 << 18

SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: Everything in ASCII but letters and digits; bytes of other alphabets count as letters.
SYMBOLS = np.array([not (c >= 128 or chr(c).isalnum()) for c in range(256)])


def _powers(base: np.uint64, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_UP, _DOWN = _powers(_BASE, 2 * _BLOCK), _powers(_INVERSE, 2 * _BLOCK)


def byte_codes(data: np.ndarray) -> np.ndarray:
    """Codes of single bytes; a word's hash mixes their sum, each times the power of its place."""
    return _CODES[data]


def place_power(place: int) -> np.uint64:
    return _UP[place]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def text_buffer(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the n + 1 offsets of its texts; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def portions(batches: Iterable[pa.RecordBatch], column: str = "text",
             size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, each with about ``size`` bytes of text or a single text."""
    for batch in batches:
        _, offsets = text_buffer(batch.column(column))
        low = 0
        while low < batch.num_rows:
            high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + size, "right")) - 1)
            yield batch.slice(low, high - low)
            low = high


class Words:
    """Every word of a text column: byte spans, hashes and the number of words per text."""

    def __init__(self, column: pa.Array | pa.ChunkedArray, lower: bool = True,
                 separators: np.ndarray = SPACES):
        self.data, offsets = text_buffer(column)
        inside = ~separators[self.data]
        first = np.zeros(len(self.data) + 1, bool)
        first[offsets] = True
        opens, closes = first[:-1].copy(), first[1:].copy()
        opens[1:] |= ~inside[:-1]
        closes[:-1] |= ~inside[1:]
        self.starts = np.flatnonzero(inside & opens)
        self.ends = np.flatnonzero(inside & closes) + 1
        self.bounds = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.bounds)
        codes = _CODES.copy()
        if lower:
            codes[65:91] = codes[97:123]
        codes[separators] = 0
        self.hashes = self._hash(codes)

    def _hash(self, codes: np.ndarray) -> np.ndarray:
        out = np.empty(len(self.starts), np.uint64)
        i = 0
        while i < len(out):
            low = self.starts[i]
            j = max(i + 1, int(np.searchsorted(self.ends, low + _BLOCK, "right")))
            size = self.ends[j - 1] - low
            up, down = (_UP, _DOWN) if size <= len(_UP) else (_powers(_BASE, size),
                                                              _powers(_INVERSE, size))
            at = self.starts[i:j] - low
            terms = codes[self.data[low:low + size]] * up[:size]
            out[i:j] = np.add.reduceat(terms, at) * down[at]
            i = j
        return mix(out)

    def beginnings(self, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
        """Which words are longer than ``size`` bytes, and a hash of the first ``size`` bytes of each."""
        longer = np.flatnonzero(self.ends - self.starts > size)
        out = np.full(len(longer), size, np.uint64)
        codes = _CODES.copy()
        codes[65:91] = codes[97:123]
        for k in range(size):
            out = out * _BASE + codes[self.data[self.starts[longer] + k]]
        return longer, mix(out)

    def word(self, i: int) -> bytes:
        return self.data[self.starts[i]:self.ends[i]].tobytes()

    def shingles(self, width: int = 5) -> list[np.ndarray]:
        """Sorted distinct hashes of ``width`` consecutive words, per text.

        A text with fewer words has its whole sequence as its only shingle; a
        text without words has none.
        """
        hashes, step = self.hashes, np.uint64(0xD1342543DE82EF95)
        rolled = np.zeros(max(0, len(hashes) - width + 1), np.uint64)
        for k in range(width):
            rolled = rolled * step + hashes[k:k + len(rolled)]
        rolled = mix(rolled)
        out = []
        for low, high in zip(self.bounds[:-1].tolist(), self.bounds[1:].tolist(), strict=True):
            if high - low >= width:
                out.append(np.unique(rolled[low:high - width + 1]))
            elif high > low:
                value = np.full(1, high - low, np.uint64)
                for h in hashes[low:high]:
                    value = value * step + h
                out.append(mix(value))
            else:
                out.append(np.empty(0, np.uint64))
        return out


class WordTable:
    """Results computed once per distinct word and kept for the following batches.

    ``compute`` takes new words as bytes and returns one row number for each,
    in storage of its own. Keys lie in a sorted array (16 bytes a word). The
    table starts afresh past ``limit`` words, which bounds a worker's memory;
    words seen again are then computed again, with the same result.
    """

    def __init__(self, compute: Callable[[list[bytes]], np.ndarray], clear: Callable[[], None],
                 limit: int = 4_000_000):
        self.compute, self.clear, self.limit = compute, clear, limit
        self.keys, self.rows = np.empty(0, np.uint64), np.empty(0, np.int64)

    def rows_of(self, words: Words) -> np.ndarray:
        """Row number of every word of ``words``."""
        keys, first, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.keys) > self.limit:
            self.clear()
            self.keys, self.rows = np.empty(0, np.uint64), np.empty(0, np.int64)
        at = np.searchsorted(self.keys, keys)
        known = at < len(self.keys)
        known[known] = self.keys[at[known]] == keys[known]
        new = np.flatnonzero(~known)
        if len(new):
            rows = self.compute([words.word(i) for i in first[new]])
            self.keys = np.insert(self.keys, at[new], keys[new])
            self.rows = np.insert(self.rows, at[new], rows)
            at = np.searchsorted(self.keys, keys)
        return self.rows[at][inverse] if len(keys) else np.empty(0, np.int64)
