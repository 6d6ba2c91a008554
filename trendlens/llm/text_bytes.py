"""Word and n-gram hashing over whole Arrow text columns.

The functions work on the UTF-8 bytes of many texts at once, so no Python code
runs per word. Words are runs of characters other than space, tab, line feed,
vertical tab, form feed and carriage return. These are single bytes in UTF-8
and never part of a longer character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

#: Texts are handled in slices of about this many bytes; a longer text is a slice of its own.
SLICE_BYTES = 1 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD6E8FEB86659FD93
_BYTES = np.arange(256)
_IS_SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    out = values ^ (values >> np.uint64(33))
    out = out * np.uint64(0xFF51AFD7ED558CCD)
    out ^= out >> np.uint64(33)
    out *= np.uint64(0xC4CEB9FE1A85EC53)
    return out ^ (out >> np.uint64(33))


_CODES = mix(_BYTES.astype(np.uint64) + _ODD)
_powers = {True: np.ones(1, np.uint64), False: np.ones(1, np.uint64)}


def _power_table(length: int, inverse: bool) -> np.ndarray:
    """Powers 0, 1, 2, ... of the hash base (or of its inverse) modulo 2**64."""
    table = _powers[inverse]
    if len(table) < length:
        base = pow(_BASE, -1, 1 << 64) if inverse else _BASE
        steps = np.full(max(length, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        table = np.cumprod(steps, dtype=np.uint64)
        if length <= SLICE_BYTES + 1:
            _powers[inverse] = table
    return table


@dataclass
class Texts:
    """Consecutive texts of a column: their bytes, and where each one starts and ends."""

    first: int
    data: np.ndarray
    bounds: np.ndarray
    fold_case: bool = False

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @cached_property
    def _prefix(self) -> np.ndarray:
        data = _LOWER[self.data] if self.fold_case else self.data
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_CODES[data] * _power_table(len(data) + 1, False)[: len(data)], out=sums[1:])
        return sums

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes of each span; equal bytes give equal hashes."""
        raw = (self._prefix[ends] - self._prefix[starts]) * _power_table(len(self.data) + 1, True)[starts]
        return mix(raw + (ends - starts).astype(np.uint64) * _ODD)

    @cached_property
    def in_word(self) -> np.ndarray:
        return ~_IS_SPACE[self.data]

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """First byte and end of every word."""
        inside = self.in_word
        edge = np.zeros(len(inside) + 1, bool)
        edge[self.bounds] = True
        before = np.concatenate(([False], inside[:-1])) & ~edge[:-1]
        after = np.concatenate((inside[1:], [False])) & ~edge[1:]
        return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1

    @cached_property
    def word_bounds(self) -> np.ndarray:
        """For each text the number of its first word; one more entry ends the last text."""
        return np.searchsorted(self.words[0], self.bounds)

    @cached_property
    def word_hashes(self) -> np.ndarray:
        return self.span_hashes(*self.words)

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many of the bytes marked in `flags` each text has."""
        sums = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return sums[self.bounds[1:]] - sums[self.bounds[:-1]]

    def byte_ngrams(self, size: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash buckets of all byte n-grams within texts, and each text's first n-gram (plus an end).

        A text shorter than `size` has none. `buckets` is a power of two.
        """
        data = (_LOWER[self.data] if self.fold_case else self.data).astype(np.uint32)
        count = max(0, len(data) - size + 1)
        grams = np.zeros(count, np.uint32)
        for k in range(size):
            grams = grams * np.uint32(257) + data[k : k + count]
        grams *= np.uint32(0x9E3779B1)
        grams >>= np.uint32(32 - buckets.bit_length() + 1)
        valid = np.ones(count, bool)
        for k in range(1, size):
            inner = self.bounds[1:-1] - k
            valid[inner[(inner >= 0) & (inner < count)]] = False
        firsts = np.concatenate(([0], np.cumsum(valid)))[np.minimum(self.bounds, count)]
        return grams[valid], firsts


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of `size` consecutive words, given the words' hashes."""
    count = max(0, len(words) - size + 1)
    out = np.full(count, size, np.uint64)
    for k in range(size):
        out = out * _ODD + words[k : k + count]
    return mix(out)


def text_slices(column: pa.Array | pa.ChunkedArray, fold_case: bool = False) -> Iterator[Texts]:
    """Split a text column into slices; a null counts as an empty text."""
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    done = 0
    for chunk in chunks:
        if not len(chunk):
            continue
        chunk = chunk.cast(pa.large_string()).fill_null("")
        _, offsets, data = chunk.buffers()
        bounds = np.frombuffer(offsets, np.int64)[chunk.offset : chunk.offset + len(chunk) + 1]
        data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
        row = 0
        while row < len(chunk):
            end = int(np.searchsorted(bounds, bounds[row] + SLICE_BYTES, side="right")) - 1
            end = min(max(end, row + 1), len(chunk))
            part = data[bounds[row] : bounds[end]]
            yield Texts(done + row, part, bounds[row : end + 1] - bounds[row], fold_case)
            row = end
        done += len(chunk)
