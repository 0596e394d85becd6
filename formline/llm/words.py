"""Hash the words and shingles of a batch of texts into arrays of 64-bit integers."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import xxhash

# An odd constant near 2**64 divided by the golden ratio; its multiples give uncorrelated seeds.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_MAX_VECTORIZED_WORD_BYTES = 64


def _build_translation_table(separators: str) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps each separator to a space."""
    targets = string.ascii_lowercase + " " * len(separators)
    return bytes.maketrans(
        (string.ascii_uppercase + separators).encode(), targets.encode()
    )


# Word delimiters: ASCII whitespace only, or ASCII whitespace and punctuation.
WHITESPACE_TRANSLATION = _build_translation_table(string.whitespace)
PUNCTUATION_TRANSLATION = _build_translation_table(
    string.whitespace + string.punctuation
)


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    mixed = values + np.uint64((seed + 1) * GOLDEN_GAMMA % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def concatenated_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start .. start + length - 1` for each (start, length) pair."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (lengths.cumsum() - lengths), lengths
    )


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


@dataclass(frozen=True)
class RaggedIntArray:
    """One variable-length list of integers, such as hashes, per text, stored as a flat array."""

    values: np.ndarray
    sizes: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each value belongs to."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def lists(self) -> list[np.ndarray]:
        """Return a view of each text's values."""
        return [
            self.values[start:end]
            for start, end in pairwise([0, *self.sizes.cumsum().tolist()])
        ]

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum `weights`, which has one entry per value, for each text."""
        return np.bincount(self.owners, weights, len(self.sizes))

    def largest_sums(self, window_size: int) -> np.ndarray:
        """Return each text's maximum sliding-window sum, or its total if shorter than a window."""
        prefix_sums = np.append(0, self.values.cumsum())
        widths = np.minimum(self.sizes, window_size)
        window_counts = self.sizes - widths + 1
        starts = concatenated_ranges(self.sizes.cumsum() - self.sizes, window_counts)
        sums = (
            prefix_sums[starts + np.repeat(widths, window_counts)] - prefix_sums[starts]
        )
        return np.maximum.reduceat(sums, window_counts.cumsum() - window_counts)

    def select(self, indexer: np.ndarray) -> RaggedIntArray:
        """Select values by boolean mask or ascending indices."""
        return RaggedIntArray(
            self.values[indexer],
            np.bincount(self.owners[indexer], minlength=len(self.sizes)),
        )

    def distinct(self) -> RaggedIntArray:
        """Return each text's distinct values in ascending order."""
        ordered = RaggedIntArray(self.values.copy(), self.sizes)
        for values in ordered.lists():
            values.sort()
        return ordered.select(find_run_starts(ordered.values, ordered.owners))


def hash_words(
    texts: Sequence[bytes], translation_table: bytes, stem_bytes: int = 0
) -> RaggedIntArray:
    """Hash each text's words in order, lowercasing A-Z.

    If `stem_bytes` is set, words longer than that share a hash when their first `stem_bytes`
    bytes match.
    """
    joined = b" " + b" ".join(texts).translate(translation_table) + b" " * 8
    in_word = np.frombuffer(joined, np.uint8) != ord(" ")
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    hashes = (np.minimum(lengths, stem_bytes + 1) if stem_bytes else lengths).astype(
        np.uint64
    )
    hashes *= np.uint64(GOLDEN_GAMMA)
    if stem_bytes:
        lengths = np.minimum(lengths, stem_bytes)

    uint64_view = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))
    pending = np.arange(len(starts))
    for offset in range(0, _MAX_VECTORIZED_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        chunks = (
            uint64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ chunks)
        pending = pending[remaining > 8]
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(joined[starts[i] : starts[i] + lengths[i]])

    text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
    return RaggedIntArray(hashes, np.diff(np.searchsorted(starts, text_starts)))


def shingle_sets(texts: Sequence[bytes], width: int) -> RaggedIntArray:
    """Return the hashes of each text's distinct `width`-word shingles.

    A text with fewer than `width` words yields one shingle; a text with no words yields none.
    """
    words = hash_words(texts, WHITESPACE_TRANSLATION)
    padded_sizes = words.sizes + width
    starts = padded_sizes.cumsum() - padded_sizes
    padded = np.zeros(padded_sizes.sum(), np.uint64)
    padded[concatenated_ranges(starts, words.sizes)] = words.values

    counts = np.maximum(words.sizes - width + 1, words.sizes > 0)
    shingle_starts = concatenated_ranges(starts, counts)
    shingles = np.zeros(len(shingle_starts), np.uint64)
    for offset in range(width):
        shingles = mix64(shingles ^ padded[offset:][shingle_starts])
    return RaggedIntArray(shingles, counts).distinct()


def lookup_positions(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return each value's 1-based position in the ascending `table`, or 0 if it is absent."""
    if not len(table):
        return np.zeros(len(values), np.int64)
    positions = np.searchsorted(table, values, "right")
    return positions * (table[positions - 1] == values)
