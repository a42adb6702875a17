"""Array views of Arrow text columns: whole batches of texts are split into words
and hashed with a few NumPy passes instead of a Python loop over words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))

#: Bytes that end a word: ASCII white space, or anything in ASCII but letters and digits.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[32, *range(9, 14)]] = True
PUNCTUATION = np.array([byte < 128 and not chr(byte).isalnum() for byte in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def pieces(column: pa.Array, limit: int = PIECE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole texts of about ``limit`` bytes.

    Yields the first row, the UTF-8 bytes of the run's texts, and the offset of
    each text in them. Null texts are empty.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return _LOWER[data]


class Words:
    """The words of a run of texts, as spans of its bytes.

    Words are runs of bytes other than ``breaks`` and never cross texts. ``at`` has
    the index of each text's first word, and the word count at its end. The hash of
    a span is a difference of prefix sums, shifted back to position 0.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = WHITE_SPACE):
        global _powers
        n = len(data)
        if len(_powers[0]) <= n:
            _powers = tuple(np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, b)])) for b in (_BASE, _BASE_INVERSE))
        gap = breaks[data]
        edge = np.ones(n + 1, bool)
        edge[1:n] = gap[:-1][: n - 1] if n else edge[1:n]
        edge[offsets] = True
        self.starts = np.flatnonzero(edge[:n] & ~gap)
        edge[1:n] = gap[1:] if n else edge[1:n]
        edge[offsets] = True
        self.ends = np.flatnonzero(edge[1:] & ~gap) + 1
        self.at = np.searchsorted(self.starts, offsets)
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum((data + np.uint64(1)) * _powers[0][:n], out=self._sums[1:])

    def hashes(self, longest: int | None = None) -> np.ndarray:
        """A 64-bit hash of every word, or of its first ``longest`` bytes."""
        ends = self.ends if longest is None else np.minimum(self.ends, self.starts + longest)
        spans = (self._sums[ends] - self._sums[self.starts]) * _powers[1][self.starts]
        return mixed(spans + (ends - self.starts).astype(np.uint64))
