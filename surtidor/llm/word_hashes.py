"""64-bit hashes of words and word shingles, computed on whole Arrow text buffers.

A word is a maximal run of bytes other than space and the control characters
9 to 13; A-Z count as a-z unless :data:`AS_WRITTEN` is given. Everything is vectorised with numpy over the bytes
of many documents at once, so no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_RNG = np.random.default_rng(20_240_601)
# Codes that keep upper and lower case apart.
AS_WRITTEN = _RNG.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_CODES = AS_WRITTEN.copy()
_BYTE_CODES[ord("A") : ord("Z") + 1] = _BYTE_CODES[ord("a") : ord("z") + 1]
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
# Another way to tell words apart: every ASCII byte but letters and digits separates them.
LETTERS_ONLY = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_BASE = np.uint64(0x9E3779B97F4A7C15 | 2)
_PLACES = _RNG.integers(1, 1 << 63, 16, dtype=np.uint64) | np.uint64(1)

# Bytes of text hashed at once: bounds the temporary arrays to some tens of MB.
CHUNK_BYTES = 2 << 20


@dataclass
class Words:
    """Word hashes of consecutive documents; document i has words[start[i]:start[i + 1]]."""

    first_row: int
    hashes: np.ndarray
    start: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and the n + 1 offsets of its rows; null is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), offsets


def _hash_words(data: np.ndarray, offsets: np.ndarray, first_row: int, separators: np.ndarray, codes: np.ndarray) -> Words:
    text = data[offsets[0] : offsets[-1]]
    bounds = offsets - offsets[0]
    if not len(text):
        return Words(first_row, np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64))
    inside = ~separators[text]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = bounds[:-1][(bounds[:-1] < len(text))]
    begins[edges] = inside[edges]  # a document's first byte never continues the document before it
    starts = np.flatnonzero(begins)
    if not len(starts):
        return Words(first_row, np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64))
    letters = np.flatnonzero(inside)
    ordinal = np.searchsorted(letters, starts)
    lengths = np.diff(np.append(ordinal, len(letters)))
    place = np.arange(len(letters)) - np.repeat(ordinal, lengths)
    powers = np.ones(int(lengths.max()), np.uint64)
    powers[1:] = _BASE
    powers = np.multiply.accumulate(powers)
    sums = np.add.reduceat(codes[text[letters]] * powers[place], ordinal)
    return Words(first_row, mix(sums + lengths.astype(np.uint64)), np.searchsorted(starts, bounds))


def hashed_words(texts: pa.Array, separators: np.ndarray = _IS_SPACE, codes: np.ndarray = _BYTE_CODES) -> Iterator[Words]:
    """Word hashes of every row, in chunks of whole documents of about :data:`CHUNK_BYTES`."""
    data, offsets = text_bytes(texts)
    row = 0
    while row < len(offsets) - 1:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1)
        yield _hash_words(data, offsets[row : end + 1], row, separators, codes)
        row = end


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of ``size`` words per document: all hashes, and n + 1 offsets.

    A document with fewer words has one shingle, its whole word sequence; one
    without words has none. The hashes of a document are sorted.
    """
    counts = np.diff(words.start)
    padded = np.concatenate([words.hashes, np.zeros(size, np.uint64)])
    windows = np.zeros(len(words.hashes), np.uint64)
    for k in range(size):
        windows += padded[k : k + len(windows)] * _PLACES[k]
    windows = mix(windows)
    found, ends = [], [0]
    for i, n in enumerate(counts):
        at = words.start[i]
        if n >= size:
            own = np.sort(windows[at : at + n - size + 1])
            own = own[np.append(True, own[1:] != own[:-1])]
        elif n:
            own = mix((words.hashes[at : at + n] * _PLACES[:n]).sum(dtype=np.uint64, keepdims=True) + np.uint64(n))
        else:
            own = windows[:0]
        found.append(own)
        ends.append(ends[-1] + len(own))
    return np.concatenate(found) if found else windows[:0], np.array(ends)
