"""Words and shingles of whole Arrow batches as numpy arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; a term is a run of ASCII letters, digits and any
other characters beyond ASCII, without punctuation. Texts are UTF-8, in which
ASCII bytes never occur inside another character. Hashes have 64 bits and do
not depend on the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WHITE_SPACE = (9, 10, 11, 12, 13, 32)

#: Bytes of text handled at a time; a single longer text is handled alone.
SLICE_BYTES = 4 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _byte_values(fold_case: bool) -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    if fold_case:
        codes[65:91] += np.uint64(32)
    return mix(codes + np.uint64(0x5851F42D4C957F2D))


_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[list(WHITE_SPACE)] = False
_IS_TERM = np.array([chr(b).isalnum() or b > 127 for b in range(256)])
_VALUES = {fold: _byte_values(fold) for fold in (False, True)}


@dataclass
class Words:
    """The words of consecutive texts; ``first[d]:first[d + 1]`` are those of text ``d``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Parts of a batch with at most ``SLICE_BYTES`` of text each, or one longer text."""
    if not batch.num_rows:
        return
    ends = np.cumsum(_offsets(batch.column(column))[2])
    begin = 0
    while begin < batch.num_rows:
        base = ends[begin - 1] if begin else 0
        stop = max(begin + 1, int(np.searchsorted(ends, base + SLICE_BYTES, side="right")))
        yield batch.slice(begin, stop - begin)
        begin = stop


def _offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes, start of each text in them, and length of each text (NULL has none)."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds[:-1] - bounds[0], np.diff(bounds)


def split_terms(texts: pa.Array) -> Words:
    """The terms of every text, with a hash each that reads A-Z as a-z."""
    return split_words(texts, fold_case=True, inside_word=_IS_TERM)


def split_words(texts: pa.Array, fold_case: bool = False, inside_word: np.ndarray = _IS_WORD) -> Words:
    """The words of every text, with a hash each; ``fold_case`` reads A-Z as a-z."""
    data, begins, lengths = _offsets(texts)
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = inside_word[data]
    opens = inside[1:-1] & ~inside[:-2]
    closes = inside[1:-1] & ~inside[2:]
    cuts = begins[(lengths > 0) & (begins > 0)]
    opens[cuts] = inside[1:-1][cuts]
    closes[cuts - 1] = inside[1:-1][cuts - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    first = np.searchsorted(start, np.append(begins, len(data)))
    if not len(start):
        return Words(data, start, end, np.zeros(0, np.uint64), first)
    size = end - start
    weights = mix(np.arange(int(size.max()), dtype=np.uint64)) | np.uint64(1)
    at = np.flatnonzero(inside[1:-1])
    firsts = np.concatenate([[0], np.cumsum(size)[:-1]])
    place = np.arange(len(at)) - np.repeat(firsts, size)
    sums = np.add.reduceat(_VALUES[fold_case][data[at]] * weights[place], firsts)
    return Words(data, start, end, mix(sums + size.astype(np.uint64)), first)


def openings(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the words longer than ``length`` bytes, and a hash of their first ``length`` bytes."""
    at = np.flatnonzero(words.end - words.start > length)
    weights = mix(np.arange(length, dtype=np.uint64)) | np.uint64(1)
    sums = np.full(len(at), length << 32, dtype=np.uint64)
    for k in range(length):
        sums += _VALUES[True][words.data[words.start[at] + k]] * weights[k]
    return at, mix(sums)


def windows(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``n`` words, and ``first`` for them: as ``Words.first``."""
    total = len(words.hashes) - n + 1
    counts = np.maximum(words.counts - n + 1, 0)
    first = np.concatenate([[0], np.cumsum(counts)])
    if total <= 0 or not first[-1]:
        return np.zeros(0, np.uint64), np.zeros_like(first)
    sums = np.zeros(total, dtype=np.uint64)
    factors = mix(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)
    for k in range(n):
        sums += words.hashes[k : k + total] * factors[k]
    at = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], counts)
    return mix(sums[at]), first


def shingle_sets(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of every text, and ``first`` for them.

    A text with fewer than ``n`` words has one shingle, its whole sequence; a
    text without words has none.
    """
    hashes, first = windows(words, n)
    counts = np.diff(first)
    for d in np.flatnonzero((words.counts > 0) & (counts == 0)) if n > 1 else ():
        own = words.hashes[words.first[d] : words.first[d + 1]]
        factors = mix(np.arange(1, len(own) + 1, dtype=np.uint64)) | np.uint64(1)
        whole = mix((own * factors).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(own)))
        hashes = np.insert(hashes, first[d], whole)
        first[d + 1 :] += 1
    for begin, stop in zip(first[:-1], first[1:], strict=True):
        hashes[begin:stop].sort()
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[first[:-1][np.diff(first) > 0]] = True
    return hashes[new], np.concatenate([[0], np.cumsum(new)])[first]


class HashSet:
    """Membership of many hashes in a fixed set; a small table rules most of them out first."""

    def __init__(self, hashes: np.ndarray) -> None:
        self.hashes = np.unique(hashes)
        self._seen = np.zeros(1 << 20, dtype=bool)
        self._seen[(self.hashes >> np.uint64(44)).astype(np.int64)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of ``hashes`` that are in the set, and their index in ``self.hashes``."""
        at = np.flatnonzero(self._seen[(hashes >> np.uint64(44)).astype(np.int64)])
        if not len(at):
            return at, at
        index = np.minimum(np.searchsorted(self.hashes, hashes[at]), len(self.hashes) - 1)
        same = self.hashes[index] == hashes[at]
        return at[same], index[same]


def owners(first: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The text that each position belongs to, given ``first`` as in ``Words.first``."""
    return np.searchsorted(first, at, side="right") - 1
