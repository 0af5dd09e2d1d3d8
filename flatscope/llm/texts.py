"""Texts inside Spark tasks: bounded slices of Arrow batches and their words as numpy arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flatscope.functions.batches import slices

_PRIME = 0x9E3779B97F4A7C15
_PRIME_INVERSE = pow(_PRIME, -1, 2**64)

WHITE_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
# Bytes of letters: A-Z, a-z and every byte of a character beyond ASCII.
LETTERS = np.array([chr(b).isalpha() and b < 128 or b >= 128 for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the texts' n + 1 offsets; null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


@dataclass
class Words:
    """Words of several texts: byte positions, a 64-bit hash each, and each text's range of words."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    of_text: np.ndarray  # text i has the words of_text[i] to of_text[i + 1]

    def text_no(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.of_text) - 1), np.diff(self.of_text))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def range_hashes(data: np.ndarray, start: np.ndarray, *ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes from each start to its end, for one or several rows of ends.

    All come from one running sum of byte * prime^position.
    """
    power = np.cumprod(np.full(len(data), _PRIME, np.uint64))
    back = np.cumprod(np.full(len(data), _PRIME_INVERSE, np.uint64))[start]
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power)])
    return np.concatenate([mixed((total[end] - total[start]) * back) for end in ends])


def word_ranges(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the maximal runs of bytes marked in the table ``inside``; none crosses from one text to the next."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    word = inside[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    begins = word & first[:-1]
    begins[1:] |= word[1:] & ~word[:-1]
    ends = word & first[1:]
    ends[:-1] |= word[:-1] & ~word[1:]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def find_words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> Words:
    """The words of ``word_ranges`` with their hashes."""
    start, end = word_ranges(data, offsets, inside)
    if not len(start):
        return Words(start, end, start.view(np.uint64), np.zeros(len(offsets), np.int64))
    return Words(start, end, range_hashes(data, start, end), np.searchsorted(start, offsets))


def word_strings(data: np.ndarray, inside: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.LargeStringArray:
    """The words of ``word_ranges`` themselves."""
    offsets = np.concatenate([[0], np.cumsum(end - start)]).astype(np.int64)
    return pa.Array.from_buffers(pa.large_string(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside[data]])])


def longer_runs(runs: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of runs of one word more, from those of ``runs`` that begin at every word and of single words."""
    return mixed(runs[:-1] * np.uint64(_PRIME) + words[len(words) - len(runs) + 1:]) if len(runs) else runs


def counted(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many elements each of the ranges between ``offsets`` has set in ``mask``."""
    total = np.concatenate([np.zeros(1, np.int64), np.cumsum(mask, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


TEXT_BITS = 20
TEXT_MASK = 2**TEXT_BITS - 1


def distinct_words(hashes: np.ndarray, text_no: np.ndarray) -> np.ndarray:
    """Each text's distinct words: 44 bits of the word's hash above the text's number, in rising order."""
    keys = np.sort((hashes << np.uint64(TEXT_BITS)) | text_no.astype(np.uint64))
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    return keys[new]
