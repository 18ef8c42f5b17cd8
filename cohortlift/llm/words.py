"""Words of whole Arrow text columns, hashed with NumPy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Words of many texts are found and hashed at once, so
the cost per word is a few array steps instead of Python objects.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

#: Texts are worked on in slices of about this many bytes, which bounds the arrays held at once; one longer text is a slice of its own.
SLICE_BYTES = 1 << 21
SLICE_ROWS = 1 << 16

_U = np.uint64
_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15

#: Bytes between words where punctuation does not count: all of ASCII but letters and digits.
NO_PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_INVERSE = pow(_BASE, -1, 1 << 64)

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_VALUES = np.random.default_rng(20240229).integers(1, _MASK, 256, dtype=np.uint64)
_LOWER_VALUES = _VALUES.copy()
_LOWER_VALUES[65:91] = _VALUES[97:123]

#: Byte values for words_of under which case and digits make no difference.
FOLDED_VALUES = _LOWER_VALUES.copy()
FOLDED_VALUES[48:58] = _VALUES[48]

_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    held = _powers.get(base)
    if held is None or len(held) < n:
        held = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        held[0] = 1
        np.multiply.accumulate(held, out=held)
        if n <= SLICE_BYTES + 1:
            _powers[base] = held
    return held[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each 64-bit value over all bits."""
    x = x ^ (x >> _U(30))
    x = x * _U(0xBF58476D1CE4E5B9)
    x = x ^ (x >> _U(27))
    x = x * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


@dataclass
class Words:
    """Words of consecutive texts.

    data: the texts' UTF-8 bytes; offsets: where each text starts in data (one more than texts).
    hashes, starts, ends: of each word; sums: running sums from which ranges are hashed; first: index of each text's first word (one more than texts).
    """

    data: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    sums: np.ndarray

    def hash_bytes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of the bytes of each range of data."""
        return mix((self.sums[ends] - self.sums[starts]) * _power(_INVERSE, len(self.data) + 1)[starts])

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        """Index of the text of each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def runs(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Hash of the words from each first up to, but without, its last."""
        sums = np.zeros(len(self.hashes) + 1, dtype=np.uint64)
        np.cumsum(self.hashes * _power(_BASE, len(self.hashes)), out=sums[1:])
        return mix((sums[last] - sums[first]) * _power(_INVERSE, len(self.hashes) + 1)[first])

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the n words from each word on, and whether they all lie in the word's text."""
        h = self.hashes
        total = max(0, len(h) - n + 1)
        out = np.zeros(len(h), dtype=np.uint64)
        powers = _power(_BASE, n)
        for k in range(n):
            out[:total] += h[k : k + total] * powers[k]
        last = np.repeat(self.first[1:], self.counts)
        return mix(out), np.arange(len(h)) + n <= last


def shingle_sets(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct n-word shingles as (index of the text, 48-bit hash), in that order.

    A text of fewer words has its whole sequence as its only shingle; one without words has none.
    At most 65,536 texts at once.
    """
    hashes, whole = words.windows(n)
    counts, powers = words.counts, _power(_BASE, n)
    short = np.flatnonzero((counts > 0) & (counts < n))
    sequence = np.zeros(len(short), dtype=np.uint64)
    for k in range(n - 1):
        has = counts[short] > k
        sequence[has] += words.hashes[words.first[short[has]] + k] * powers[k]
    texts = np.concatenate([words.text_of[whole], short]).astype(np.uint64)
    keys = (texts << _U(48)) | (np.concatenate([hashes[whole], mix(sequence)]) >> _U(16))
    keys.sort()
    keys = keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys
    return (keys >> _U(48)).astype(np.int64), keys & _U((1 << 48) - 1)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, one after the other, and where each starts; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def words_of(texts: pa.Array, lower: bool = False, parts: np.ndarray = SPACE, values: np.ndarray | None = None) -> Words:
    """Words of every text; with lower, A-Z hash like a-z. parts: which of the 256 bytes stand between words; values: what each byte counts as."""
    data, offsets = text_bytes(texts)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(data, offsets, np.zeros(0, np.uint64), none, none, np.zeros(len(offsets), np.int64), np.zeros(1, np.uint64))
    inside = ~parts[data]
    filled = offsets[1:] > offsets[:-1]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    at = offsets[:-1][filled]
    begins[at] = inside[at]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:]
    at = offsets[1:][filled] - 1
    stops[at] = inside[at]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((values if values is not None else _LOWER_VALUES if lower else _VALUES)[data] * _power(_BASE, len(data)), out=sums[1:])
    words = Words(data, offsets, sums, starts, ends, np.searchsorted(starts, offsets), sums)
    words.hashes = words.hash_bytes(starts, ends)
    return words


def slices(batch: pa.RecordBatch, text: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in row ranges that hold about size bytes of text each."""
    lengths = pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(lengths)
    row = 0
    while row < batch.num_rows:
        before = ends[row - 1] if row else 0
        stop = min(max(row + 1, int(np.searchsorted(ends, before + size, side="right"))), row + SLICE_ROWS)
        yield batch.slice(row, stop - row)
        row = stop
