"""Words of whole text columns as NumPy arrays, without a Python object for each word.

Texts are read from Arrow's own buffers in blocks of whole documents, so memory follows the
block size (or the longest document), not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19
#: Bytes of white space, and bytes that are neither ASCII letters or digits nor part of a longer character.
SPACES = bytes([0x20, *range(0x09, 0x0E)])
NOT_WORD = bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) for runs of whole texts. NULL texts are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_binary())
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + block_bytes, side="right")) - 1)
        yield row, data[ends[row]: ends[stop]], ends[row: stop + 1] - ends[row]
        row = stop


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64 bits, in place."""
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    values ^= values >> np.uint64(33)
    return values


class Hasher:
    """64-bit hashes of words and other byte ranges, with A to Z lower-cased.

    A range's hash is a difference of prefix sums of (value of byte) * BASE^position, times
    BASE^-start. It takes a few passes over the bytes, however many ranges are asked for.
    """

    BASE = 0x9E3779B97F4A7C15

    def __init__(self, separators: bytes = SPACES, lower: bool = True):
        self.is_word = np.ones(256, bool)
        self.is_word[list(separators)] = False
        self.value = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
        if lower:
            self.value[0x41:0x5B] = self.value[0x61:0x7B]
        self.powers = self.inverse = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self.powers) < n:
            size = max(n, BLOCK_BYTES + 1)
            for name, base in (("powers", self.BASE), ("inverse", pow(self.BASE, -1, 1 << 64))):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))

    def prefix_sums(self, data: np.ndarray) -> np.ndarray:
        self._grow(len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.value[data] * self.powers[: len(data)], out=sums[1:])
        return sums

    def ranges(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of each byte range [start, end)."""
        return mix((sums[ends] - sums[starts]) * self.inverse[starts])

    def word_bounds(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of all words, and the number of words before each document's first (and the total)."""
        inside = self.is_word[data]
        edge = np.empty(len(data) + 1, bool)
        edge[0] = edge[-1] = True
        np.not_equal(inside[1:], inside[:-1], out=edge[1:-1])
        edge[offsets] = True
        cuts = np.flatnonzero(edge)
        kept = inside[cuts[:-1]] if len(data) else np.zeros(0, bool)
        starts, ends = cuts[:-1][kept], cuts[1:][kept]
        return starts, ends, np.searchsorted(starts, offsets)

    def words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words in order, and each document's first word number (and the total)."""
        starts, ends, first = self.word_bounds(data, offsets)
        return self.ranges(self.prefix_sums(data), starts, ends), first


def shingles(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive words within each document, and each document's first shingle number.

    A document with fewer words, but not none, has one shingle: its whole sequence.
    """
    counts = np.diff(first)
    total = len(words)
    hashed = np.zeros(total, np.uint64)
    factor = 1
    place = np.arange(total) - np.repeat(first[:-1], counts)
    left = np.repeat(counts, counts) - place
    for step in range(size):
        reach = total - step
        if reach <= 0:
            break
        add = words[step:] * np.uint64(factor | 1)
        add[left[:reach] <= step] = 0
        hashed[:reach] += add
        factor = factor * 0xD6E8FEB86659FD93 % (1 << 64)
    keep = (left >= size) | (place == 0)
    number = np.concatenate(([0], np.cumsum(keep)))
    return mix(hashed[keep]), number[first]
