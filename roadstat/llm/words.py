"""Vectorised word splitting and hashing over Arrow text columns.

A word is a maximal run of bytes other than blank, tab, line feed, vertical
tab, form feed and carriage return.  All of these are single bytes in UTF-8,
so whole columns can be split on their bytes without decoding them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_ORDER = np.array([pow(_BASE, 3 * i + 5, 1 << 64) for i in range(64)], dtype=np.uint64)
_powers = {"up": np.ones(1, dtype=np.uint64), "down": np.ones(1, dtype=np.uint64)}


def _power_table(kind: str, base: int, length: int) -> np.ndarray:
    if len(_powers[kind]) < length:
        table = np.full(length, base, dtype=np.uint64)
        table[0] = 1
        _powers[kind] = np.cumprod(table)
    return _powers[kind]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that their order is close to random."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass
class WordBlock:
    """The words of some consecutive rows of a text column."""

    first_row: int
    offsets: np.ndarray  # byte offsets of the rows in ``data``, one more than rows
    data: np.ndarray  # the rows' bytes
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray  # byte after each word
    bounds: np.ndarray  # row r has the words bounds[r] to bounds[r + 1]

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word's bytes."""
        size = len(self.data) + 1
        sums = np.zeros(size, dtype=np.uint64)
        np.cumsum((self.data + np.uint64(1)) * _power_table("up", _BASE, size)[:-1][: size - 1], out=sums[1:])
        down = _power_table("down", _INVERSE, size)
        return mix((sums[self.ends] - sums[self.starts]) * down[self.starts])


def byte_column(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of a text or binary column; a null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return offsets, np.frombuffer(data or b"", dtype=np.uint8)


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                slice_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each slice holds about ``slice_bytes`` of text, or one row.

    At the end, memory that Arrow keeps for reuse is given back, as the worker
    process may stay idle for a while.
    """
    for batch in batches:
        offsets, _ = byte_column(batch.column(column))
        row = 0
        while row < batch.num_rows:
            last = int(np.searchsorted(offsets, offsets[row] + slice_bytes, side="right")) - 1
            last = min(max(last, row + 1), batch.num_rows)
            yield batch.slice(row, last - row)
            row = last
    pa.default_memory_pool().release_unused()


def word_blocks(texts: pa.Array, lower: bool = False, block_bytes: int = 1 << 18,
                between: np.ndarray = SPACE) -> Iterator[WordBlock]:
    """Split a text column into words, about ``block_bytes`` of text at a time.

    Arrays over a block take some 50 times its bytes, and a worker process keeps
    much of that memory, so blocks are small.  A text longer than a block is a
    block of its own.  ``lower`` turns the letters A to Z into lower case first.
    ``between`` says which bytes stand between words.
    """
    all_offsets, all_data = byte_column(texts)
    row = 0
    while row < len(texts):
        last = int(np.searchsorted(all_offsets, all_offsets[row] + block_bytes, side="right")) - 1
        last = min(max(last, row + 1), len(texts))
        data = all_data[all_offsets[row]:all_offsets[last]]
        offsets = all_offsets[row:last + 1] - all_offsets[row]
        if lower:
            data = LOWER[data]
        space = between[data]
        edge = np.zeros(len(data) + 1, dtype=bool)  # a row begins or ends here
        edge[offsets] = True
        before = edge[:-1].copy()
        before[1:] |= space[:-1]
        after = edge[1:].copy()
        after[:-1] |= space[1:]
        starts = np.flatnonzero(before & ~space)
        yield WordBlock(row, offsets, data, starts, np.flatnonzero(after & ~space) + 1,
                        np.searchsorted(starts, offsets))
        row = last


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` consecutive words, given the words' hashes.

    Fewer words than ``width`` make one run; no words make none.
    """
    width = min(width, len(words))
    if not width:
        return words
    total = words[: len(words) - width + 1] * _ORDER[0]
    for i in range(1, width):
        total = total + words[i: len(words) - width + 1 + i] * _ORDER[i]
    return mix(total)


def run_hashes(words: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hashes of the runs of words from ``first`` up to, but without, ``last``."""
    sums = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * _power_table("up", _BASE, len(words) + 1)[:-1][:len(words)], out=sums[1:])
    return mix((sums[last] - sums[first]) * _power_table("down", _INVERSE, len(words) + 1)[first])
