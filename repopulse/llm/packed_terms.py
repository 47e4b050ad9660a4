"""Terms of many texts, found and grouped on numpy arrays.

A term is a longest run of certain bytes.  Terms of up to 8 bytes are packed into
one 64-bit word and terms of up to 16 bytes into two; both are put in order by a
radix sort of 16-bit digits.  Longer terms go to buckets of similar length, each
sorted as fixed-width byte strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 6 << 20
WORD = 8


def term_bytes(digits: bool) -> np.ndarray:
    """For every byte, the byte that stands for it in a term, or 0 outside terms.

    ASCII letters count, in lower case, as do all bytes of characters beyond ASCII,
    and digits if asked for.
    """
    table = np.zeros(256, np.uint8)
    table[128:] = np.arange(128, 256)
    for first, last, shift in [("a", "z", 0), ("A", "Z", 32)] + [("0", "9", 0)] * digits:
        codes = np.arange(ord(first), ord(last) + 1)
        table[codes] = codes + shift
    return table


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of ``batch`` whose texts take up to ``most_bytes`` together, or one row."""
    ends = text_offsets(batch.column(column))[1:]
    start = 0
    while start < batch.num_rows:
        limit = (ends[start - 1] if start else text_offsets(batch.column(column))[0]) + most_bytes
        stop = max(start + 1, int(np.searchsorted(ends, limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def text_offsets(column: pa.Array) -> np.ndarray:
    """Where each text begins in the column's bytes, and where the last one ends."""
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32) if len(column) else np.zeros(1, int)
    return offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)


@dataclass
class Terms:
    """Occurrences of terms: bytes, where each begins, its length, and the row it is in."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    rows: np.ndarray

    def text(self, chosen: np.ndarray) -> pa.Array:
        """The chosen occurrences as strings."""
        ends = np.r_[0, np.cumsum(self.lengths[chosen])]
        if ends[-1] >= 2**31:
            raise ValueError("the terms of one slice exceed two gigabytes")
        data = self.data[_ranges(self.starts[chosen], self.lengths[chosen])]
        return pa.StringArray.from_buffers(len(chosen), pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data))

    def by_term(self) -> tuple[np.ndarray, np.ndarray]:
        """Occurrences with equal terms side by side, otherwise as they were, and
        for each whether another term begins there."""
        orders, fresh = [np.zeros(0, np.int64)], [np.zeros(0, bool)]
        width, shorter = WORD, 0
        while shorter < self.lengths.max(initial=0):
            mine = np.flatnonzero((self.lengths > shorter) & (self.lengths <= width))
            if len(mine):
                keys = self._words(mine, width // WORD) if width <= 2 * WORD else [self._padded(mine, width)]
                order = radix_order(keys) if width <= 2 * WORD else np.argsort(keys[0], kind="stable")
                new = np.zeros(len(mine), bool)
                new[0] = True
                for key in keys:
                    key = key[order]
                    new[1:] |= key[1:] != key[:-1]
                orders.append(mine[order])
                fresh.append(new)
            width, shorter = 2 * width, width
        return np.concatenate(orders), np.concatenate(fresh)

    def _words(self, chosen: np.ndarray, n: int) -> list[np.ndarray]:
        """The terms as ``n`` words each, the first byte highest, padded with zeros."""
        padded = np.r_[self.data, np.zeros(n * WORD, np.uint8)]
        at_any_byte = np.ndarray(len(padded) - WORD + 1, ">u8", padded, strides=(1,))
        words = []
        for i in range(n):
            left = np.clip(self.lengths[chosen] - i * WORD, 0, WORD)
            word = at_any_byte[self.starts[chosen] + i * WORD].astype(np.uint64)
            unused = (8 * (WORD - left)).astype(np.uint64)
            words.append(word >> unused << unused)
        return words

    def _padded(self, chosen: np.ndarray, width: int) -> np.ndarray:
        lengths = self.lengths[chosen]
        grid = np.zeros(len(chosen) * width, np.uint8)
        grid[_ranges(np.arange(len(chosen)) * width, lengths)] = self.data[_ranges(self.starts[chosen], lengths)]
        return grid.view(f"S{width}")


def find_terms(column: pa.Array, table: np.ndarray) -> Terms:
    """All terms of the column's texts, row after row; no term spans two rows."""
    offsets = text_offsets(column)
    source = column.buffers()[2] if len(column) else None
    raw = np.frombuffer(source, np.uint8)[offsets[0] : offsets[-1]] if source else np.zeros(0, np.uint8)
    offsets -= offsets[0]
    data = table[raw]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = data != 0
    starts = np.flatnonzero(inside[1:-1] & (edge[:-1] | ~inside[:-2]))
    ends = np.flatnonzero(inside[1:-1] & (edge[1:] | ~inside[2:])) + 1
    per_row = np.diff(np.searchsorted(starts, offsets))
    return Terms(data, starts, ends - starts, np.repeat(np.arange(len(column)), per_row))


def radix_order(words: list[np.ndarray]) -> np.ndarray:
    """The stable order of keys made of one or more 64-bit words, highest word first."""
    order = np.arange(len(words[0]))
    for word in reversed(words):
        for shift in range(0, 64, 16):
            digit = (word >> np.uint64(shift)).astype(np.uint16)[order]
            if digit.any():
                order = order[np.argsort(digit, kind="stable")]  # numpy sorts 16-bit keys by radix
    return order


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of all ranges, one range after another."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum())
