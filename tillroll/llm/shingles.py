"""Vectorised hashing of word shingles for a batch of texts.

A word is a run of letters and digits in any script. Case, punctuation and whitespace are ignored.
"""

import re
import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5

# Any odd multiplier works, because odd numbers are invertible modulo 2**64.
_CHAR_HASH_BASE = 0x9E3779B97F4A7C15
_WORD_HASH_BASE = 0xD1342543DE82EF95
_WINDOW_CHARACTERS = 1 << 18
_SPACE = re.compile(r"\s")
_UNSEEN_SENTINEL = np.iinfo(np.uint32).max


class Hashes(NamedTuple):
    """Ragged array of hashes in text order. The hashes of text `i` are `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    def of(self, text_index: int) -> np.ndarray:
        return self.values[self.bounds[text_index] : self.bounds[text_index + 1]]

    def where(self, mask: np.ndarray) -> "Hashes":
        indices = np.flatnonzero(mask)
        return Hashes(self.values[indices], np.searchsorted(indices, self.bounds))

    def as_sets(self) -> pa.ListArray:
        """Return each text's distinct hashes as signed integers, sorted by unsigned value."""
        text_indices = np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))
        sorted_values = self.values[np.lexsort((self.values, text_indices))]
        is_first = np.ones(len(sorted_values), bool)
        is_first[1:] = (sorted_values[1:] != sorted_values[:-1]) | (
            text_indices[1:] != text_indices[:-1]
        )
        distinct = Hashes(sorted_values, self.bounds).where(is_first)
        return pa.ListArray.from_arrays(
            distinct.bounds.astype(np.int32), distinct.values.view(np.int64)
        )


class WordHasher:
    """Computes a polynomial hash of each case-folded word. Lookup tables are cached across batches."""

    def __init__(self):
        self._letters = np.full(sys.maxunicode + 1, _UNSEEN_SENTINEL, np.uint32)
        self._powers = self._inverses = np.empty(0, np.uint64)

    def __call__(self, texts: pa.Array) -> Hashes:
        strings = texts.to_pylist()
        joined, window_start = " ".join(["", *strings]), 0
        word_starts = [np.empty(0, int)]
        hashes = [np.empty(0, np.uint64)]
        while window_start < len(joined):
            next_space = _SPACE.search(joined, window_start + _WINDOW_CHARACTERS)
            window_end = next_space.start() if next_space else len(joined)
            word_offsets, window_hashes = self._hash_words(
                joined[window_start:window_end]
            )
            word_starts.append(window_start + word_offsets)
            hashes.append(window_hashes)
            window_start = window_end
        text_starts = np.cumsum([0, *(len(string) + 1 for string in strings)])
        return Hashes(
            np.concatenate(hashes),
            np.searchsorted(np.concatenate(word_starts), text_starts),
        )

    def _hash_words(self, window: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and hash of each word. `window` must start with whitespace."""
        folded = self._fold(np.frombuffer(window.encode("utf-32-le"), np.uint32))
        is_word_char = folded > 0
        word_starts = np.flatnonzero(is_word_char[1:] > is_word_char[:-1]) + 1
        if len(folded) > len(self._powers):
            self._powers = np.full(len(folded), _CHAR_HASH_BASE, np.uint64).cumprod()
            self._inverses = np.full(
                len(folded), pow(_CHAR_HASH_BASE, -1, 2**64), np.uint64
            ).cumprod()
        sums = np.add.reduceat(folded * self._powers[: len(folded)], word_starts)
        return word_starts, _splitmix64(sums * self._inverses[word_starts])

    def _fold(self, code_points: np.ndarray) -> np.ndarray:
        """Case-fold alphanumeric code points and map all others to 0."""
        folded = self._letters.take(code_points)
        if folded.max(initial=0) < _UNSEEN_SENTINEL:
            return folded
        for code_point in np.unique(code_points[folded == _UNSEEN_SENTINEL]).tolist():
            self._letters[code_point] = (
                ord(chr(code_point).casefold()[0]) if chr(code_point).isalnum() else 0
            )
        return self._letters.take(code_points)


def shingle_hashes(word_hashes: Hashes, shingle_size: int) -> Hashes:
    """Hash every run of `shingle_size` words. Shorter texts yield one shingle, and texts with no words yield none."""
    word_counts = np.diff(word_hashes.bounds)
    words_remaining = np.repeat(word_hashes.bounds[1:], word_counts) - np.arange(
        len(word_hashes.values)
    )
    sums = word_hashes.values.copy()
    for offset in range(1, shingle_size):
        sums[:-offset] += (
            word_hashes.values[offset:]
            * np.uint64(pow(_WORD_HASH_BASE, offset, 2**64))
            * (words_remaining[:-offset] > offset)
        )
    return Hashes(_splitmix64(sums), word_hashes.bounds).where(
        words_remaining >= np.repeat(np.minimum(word_counts, shingle_size), word_counts)
    )


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to distribute values uniformly over 64 bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
