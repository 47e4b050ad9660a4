"""Simple-8b integer coding on numpy arrays.

A 64-bit word holds a 4-bit selector and 60 bits of payload.  The selector
says how many integers the payload holds and how wide each of them is.
Integers of 60 bits and more are escapes: the payload is then an index into
a list kept beside the words.

Values are coded in blocks of ``BLOCK``.  No word crosses a block, and the
offset of each block's first word is kept, so all blocks are coded and decoded
side by side instead of word after word.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1024

# Integers per word and bits per integer, for selectors 1 to 14.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
ESCAPE = 0

_LIMITS = np.uint64(1) << WIDTHS.astype(np.uint64)
_SMALL = np.searchsorted(_LIMITS, np.arange(1 << 16, dtype=np.uint64), side="right").astype(np.uint8)
_STRIDE = BLOCK + COUNTS[0] - 1  # a block, and what its last word may leave unused


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, the offset of each block's first word, and escaped values."""
    n_blocks = -(-len(values) // BLOCK)
    grid = np.zeros((n_blocks, _STRIDE), np.uint64)
    whole = np.zeros(n_blocks * BLOCK, np.uint64)
    whole[: len(values)] = values
    grid[:, :BLOCK] = whole.reshape(n_blocks, BLOCK)
    selectors = _widest_fit(_width_classes(grid))
    at = _word_starts(selectors, len(values))

    chosen = selectors[at]
    first = at[0] * _STRIDE + at[1]
    flat = grid.reshape(-1)
    words = chosen.astype(np.uint64) << np.uint64(60)
    for selector, (count, width) in enumerate(zip(COUNTS, WIDTHS), 1):
        mine = np.flatnonzero(chosen == selector)
        payload = np.zeros(len(mine), np.uint64)
        for j in range(count if len(mine) else 0):
            payload |= flat[first[mine] + j] << np.uint64(j * width)
        words[mine] |= payload
    escaped = np.flatnonzero(chosen == ESCAPE)
    words[escaped] = np.arange(len(escaped), dtype=np.uint64)
    offsets = np.searchsorted(at[0], np.arange(n_blocks))
    return words, offsets.astype(np.uint32), flat[first[escaped]]


def unpack(words: np.ndarray, offsets: np.ndarray, escapes: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` values that ``pack`` coded."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    counts = np.r_[1, COUNTS][selectors]
    before = np.cumsum(counts) - counts
    per_block = np.diff(np.r_[offsets.astype(np.int64), len(words)])
    block = np.repeat(np.arange(len(offsets)), per_block)
    first = before - before[offsets[block]] + block * _STRIDE if len(words) else before
    flat = np.zeros(len(offsets) * _STRIDE, np.uint64)
    for selector, (count, width) in enumerate(zip(COUNTS, WIDTHS), 1):
        mine = np.flatnonzero(selectors == selector)
        mask = np.uint64((1 << int(width)) - 1)
        payload, start = words[mine], first[mine]
        for j in range(count if len(mine) else 0):
            flat[start + j] = (payload >> np.uint64(j * width)) & mask
    escaped = np.flatnonzero(selectors == ESCAPE)
    flat[first[escaped]] = escapes[words[escaped].astype(np.int64)]
    return flat.reshape(-1, _STRIDE)[:, :BLOCK].reshape(-1)[:n]


def _width_classes(values: np.ndarray) -> np.ndarray:
    """How many of the widths are too narrow for each value."""
    if values.size and values.max() < len(_SMALL):
        return _SMALL[values]
    return np.searchsorted(_LIMITS, values, side="right").astype(np.uint8)


def _widest_fit(classes: np.ndarray) -> np.ndarray:
    """For a word starting at each value, the selector that holds the most.

    A selector with fewer and wider integers fits wherever its predecessor
    does, so the number of selectors that don't fit names the first that does.
    """
    misfits = np.zeros((len(classes), BLOCK), np.uint8)
    largest, reach = classes, 1  # the largest class of the next `reach` values
    for selector in range(len(COUNTS), 0, -1):
        step = COUNTS[selector - 1] - reach
        if step:
            largest = np.maximum(largest[:, :-step], largest[:, step:])
            reach += step
        misfits += largest[:, :BLOCK] >= selector
    return np.where(misfits < len(COUNTS), misfits + 1, ESCAPE).astype(np.uint8)


def _word_starts(selectors: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Block and position of the values that begin a word, in order."""
    counts = np.r_[1, COUNTS]
    starts = np.zeros(selectors.shape, bool)
    block = np.arange(len(selectors))
    ends = np.minimum(n - block * BLOCK, BLOCK)
    position = np.zeros_like(block)
    while len(block):
        starts[block, position] = True
        position = position + counts[selectors[block, position]]
        more = position < ends[block]
        block, position = block[more], position[more]
    return np.nonzero(starts)
