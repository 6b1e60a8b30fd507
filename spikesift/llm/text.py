"""Whole Arrow string columns as numpy arrays: words, lines and their hashes without a loop per row.

A block of texts is one byte array with row offsets. Polynomial prefix sums over the bytes give the hash of
any span (word, line, n-gram) from two of their entries, so the cost of hashing follows the bytes read and
not the number of spans. Sums are taken modulo a prime: modulo a power of two, some strings of two letters
would have equal hashes whatever the base.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U = np.uint64
PRIME = 2**31 - 1
BASES = ((1_318_526_743, 562_914_371), (1_936_184_503, 871_443_229))
SPACE = np.zeros(256, bool)
SPACE[[0x20, 9, 10, 11, 12, 13]] = True
BLOCK_BYTES = 1 << 20
BLOCK_ROWS = 4096

_letters = np.arange(1, 257, dtype=np.uint64)
_folded = _letters.copy()
_folded[65:91] = _letters[97:123]
_powers: dict[int, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    h = (h ^ (h >> U(33))) * U(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> U(29))) * U(0xC4CEB9FE1A85EC53)
    return h ^ (h >> U(32))


def residue(x: np.ndarray) -> np.ndarray:
    """x modulo PRIME, for 64-bit x: bits above the 31st count as much as those 31 places below."""
    for _ in range(2):
        high = x >> U(31)
        x = x & U(PRIME)
        x += high
    return np.minimum(x, x - U(PRIME))  # below PRIME the difference wraps around


def powers(base: int, n: int) -> np.ndarray:
    """base**i modulo PRIME for i < n; kept for the next call."""
    have = _powers.get(base, np.ones(1, np.uint64))
    if have.size < n:
        while have.size < max(n, BLOCK_BYTES + 1):
            have = np.concatenate([have, residue(have * U(pow(base, have.size, PRIME)))])
        _powers[base] = have
    return have[:n]


class Block:
    """Some rows of a string column. ``first`` is the number of its first row in the column."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, first: int = 0):
        self.data, self.offsets, self.first = data, offsets, first
        self.rows = offsets.size - 1
        self._sums: dict[tuple[bool, int], list[np.ndarray]] = {}

    def words(self, apart: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every run of bytes that are not ``apart`` (white space), and each row's offsets into them."""
        n = self.data.size
        inside = ~apart[self.data]
        cut = np.zeros(n + 1, bool)
        cut[self.offsets] = True
        before = np.empty(n, bool)
        before[:1] = True
        before[1:] = ~inside[:-1]
        starts = np.flatnonzero(inside & (before | cut[:-1]))
        after = np.empty(n, bool)
        after[-1:] = True
        after[:-1] = ~inside[1:]
        ends = np.flatnonzero(inside & (after | cut[1:])) + 1
        return starts, ends, np.searchsorted(starts, self.offsets)

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every line (text between line feeds; an empty text is one line), and row offsets."""
        feeds = np.flatnonzero(self.data == 10)
        # A row has one line more than it has line feeds, so row r's lines begin r places later.
        at = np.searchsorted(feeds, self.offsets) + np.arange(self.rows + 1)
        starts, ends = np.empty(at[-1], np.int64), np.empty(at[-1], np.int64)
        is_first, is_last = np.zeros(at[-1], bool), np.zeros(at[-1], bool)
        is_first[at[:-1]] = True
        is_last[at[1:] - 1] = True
        starts[is_first], starts[~is_first] = self.offsets[:-1], feeds + 1
        ends[is_last], ends[~is_last] = self.offsets[1:], feeds
        return starts, ends, at

    def hashes(self, starts: np.ndarray, ends: np.ndarray, fold: bool = True, which: int = 0) -> np.ndarray:
        """64-bit hash of each span; ``fold`` hashes A-Z as a-z; ``which`` picks one of two hash functions."""
        size = self.data.size
        if (fold, which) not in self._sums:
            letters = (_folded if fold else _letters)[self.data]
            self._sums[fold, which] = [np.zeros(size + 1, np.uint64) for _ in BASES[which]]
            for base, sums in zip(BASES[which], self._sums[fold, which], strict=True):
                terms = letters * powers(base, size)
                # A term has 39 bits at most, so the sum of a longer text's could pass 64.
                np.cumsum(terms if size < 1 << 25 else residue(terms), out=sums[1:])
        out = (ends - starts).astype(np.uint64)
        for base, sums in zip(BASES[which], self._sums[fold, which], strict=True):
            span = residue(sums[ends] - sums[starts])
            span *= powers(pow(base, -1, PRIME), size + 1)[starts]
            out = mix((out << U(31)) ^ (out >> U(33)) ^ residue(span))
        return out

    def points(self) -> np.ndarray:
        """Number of code points that begin before each byte position."""
        out = np.zeros(self.data.size + 1, np.int64)
        np.cumsum((self.data & 0xC0) != 0x80, out=out[1:])
        return out


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and row offsets of a string or binary column; null counts as empty."""
    if column.null_count:
        column = pc.fill_null(column, "" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, where, data = column.buffers()
    offsets = np.frombuffer(where, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def blocks(column: pa.Array) -> Iterator[Block]:
    """The column in runs of rows of about BLOCK_BYTES; a longer text is a block of its own."""
    data, offsets = buffers(column)
    i = 0
    while i < len(column):
        j = int(np.searchsorted(offsets, offsets[i] + BLOCK_BYTES, "right")) - 1
        j = min(max(j, i + 1), i + BLOCK_ROWS, len(column))
        yield Block(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], i)
        i = j


def row_of(offsets: np.ndarray) -> np.ndarray:
    """The row number of every item, from each row's offsets into the items."""
    return np.repeat(np.arange(offsets.size - 1), np.diff(offsets))
