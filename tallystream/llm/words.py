"""Words of whole texts as NumPy arrays, for work inside Arrow tasks.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return.  All words of a block of texts are found and hashed at once; a hash is a
random polynomial over the word's bytes, so it depends on the word alone and is the same
on every executor.  Blocks hold about ``BLOCK_BYTES`` of text (or one longer text), which
bounds the memory of a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
CHARACTERS = ~SPACE & ((np.arange(256) & 0xC0) != 0x80)  # first bytes of code points in words
LETTERS_AND_DIGITS = np.arange(256) >= 128  # and every byte of a non-ASCII character
LETTERS_AND_DIGITS[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_WINDOW = np.random.default_rng(5).integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def series(base: int) -> np.ndarray:
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    return series(_BASE), series(pow(_BASE, -1, 1 << 64))


@dataclass
class Block:
    """Words of consecutive texts: ``first`` is the row of the block's first text."""

    first: int
    data: np.ndarray  # the texts' bytes
    offsets: np.ndarray  # start of each text in data, and the end of the last
    starts: np.ndarray  # start of each word in data
    ends: np.ndarray
    bounds: np.ndarray  # number of the first word of each text, and of all words

    @property
    def n_texts(self) -> int:
        return len(self.offsets) - 1

    @property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.n_texts), np.diff(self.bounds))

    def hashes(self, lower: bool = True) -> np.ndarray:
        """A 64-bit hash of each word, with A-Z lower-cased unless told otherwise."""
        return self.span_hashes(self.starts, self.ends, lower)

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray, lower: bool = True) -> np.ndarray:
        """A 64-bit hash of the bytes of each span; an empty span hashes to a constant."""
        if not len(starts):
            return np.zeros(0, np.uint64)
        size = max(2 * BLOCK_BYTES, 1 << int(len(self.data)).bit_length())
        powers, inverse = _powers(size)
        sums = np.zeros(len(self.data) + 1, np.uint64)
        values = _BYTE_VALUES[LOWER[self.data] if lower else self.data]
        values *= powers[: len(values)]
        np.cumsum(values, out=sums[1:])
        return mix((sums[ends] - sums[starts]) * inverse[starts])

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text of each line, split at line feeds; every text has at least one."""
        feeds = np.flatnonzero(self.data == 10)
        starts = np.sort(np.concatenate([self.offsets[:-1], feeds + 1]), kind="stable")
        ends = np.sort(np.concatenate([self.offsets[1:], feeds]), kind="stable")
        counts = np.diff(np.searchsorted(feeds, self.offsets)) + 1
        return starts, ends, np.repeat(np.arange(self.n_texts), counts)

    def byte_sums(self, chosen: np.ndarray) -> np.ndarray:
        """Number of bytes of each text for which ``chosen`` (by byte value) is true."""
        total = np.zeros(len(self.data) + 1, np.int64)
        np.cumsum(chosen[self.data], out=total[1:])
        return np.diff(total[self.offsets])

    def take(self, keep: np.ndarray) -> "Block":
        """The block with only the texts for which ``keep`` is true."""
        if keep.all():
            return self
        lengths, words = np.diff(self.offsets), np.diff(self.bounds)
        gone = np.where(keep, 0, lengths).cumsum()
        own = np.repeat(keep, words)
        shift = np.repeat(gone, words)[own]
        edges = lambda n: np.concatenate([[0], n[keep].cumsum()])
        data = self.data[np.repeat(keep, lengths)]
        return Block(self.first, data, edges(lengths), self.starts[own] - shift, self.ends[own] - shift, edges(words))

    def sums(self, per_word: np.ndarray) -> np.ndarray:
        """Sum of a value of each word over each text."""
        total = np.zeros(len(per_word) + 1, np.float64 if per_word.dtype.kind == "f" else np.int64)
        np.cumsum(per_word, out=total[1:])
        return np.diff(total[self.bounds])


def blocks(texts: pa.Array, in_word: np.ndarray = ~SPACE) -> Iterator[Block]:
    """Split the texts of an Arrow string column into blocks; null counts as empty.

    Words are the longest runs of bytes for which ``in_word`` is true.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        own = offsets[first : last + 1] - offsets[first]
        part = data[offsets[first] : offsets[last]]
        inside = in_word[part]
        before, after = np.zeros(len(part), bool), np.zeros(len(part), bool)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        edges = own[(own > 0) & (own < len(part))]
        before[edges], after[edges - 1] = False, False
        starts = np.flatnonzero(inside & ~before)
        ends = np.flatnonzero(inside & ~after) + 1
        yield Block(first, part, own, starts, ends, np.searchsorted(starts, own))
        first = last


def windows(block: Block, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of ``size`` words inside one text, and the number of its first word."""
    count = max(0, len(hashes) - size + 1)
    if not count:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    text = block.text_of_word
    at = np.flatnonzero(text[:count] == text[size - 1 :])
    joined = np.zeros(len(at), np.uint64)
    for k in range(size):
        joined += hashes[at + k] * _WINDOW[k]
    return mix(joined), at


def shingle_sets(block: Block, size: int = 5) -> Iterator[np.ndarray]:
    """The sorted distinct word shingles of each text.

    A text of fewer words than a shingle has its whole word sequence as its one shingle; a
    text without words has none.
    """
    hashes = block.hashes()
    shingles, at = windows(block, hashes, size)
    cuts = np.searchsorted(at, block.bounds)
    for k in range(block.n_texts):
        first, last = block.bounds[k], block.bounds[k + 1]
        if last - first >= size:
            yield np.unique(shingles[cuts[k] : cuts[k + 1]])
        elif last > first:
            few = hashes[first:last] * _WINDOW[16 : 16 + last - first]
            yield mix(few.sum(dtype=np.uint64, keepdims=True) + np.uint64(last - first))
        else:
            yield np.zeros(0, np.uint64)
