"""Minimal perfect hashing of 32-byte digests with multi-level bit arrays (Limasset et al., 2017)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from formline.llm.words import mix64

DIGEST_BYTES = 32
_BITS_PER_KEY = 2


def to_digest_matrix(digests: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert binary values of whole digests to a matrix with four 64-bit words per digest row."""
    return np.frombuffer(b"".join(digests.to_pylist()), "<u8").reshape(
        -1, DIGEST_BYTES // 8
    )


def _hash_positions(digests: np.ndarray, level: int, size: int) -> np.ndarray:
    hashes = np.zeros(len(digests), np.uint64)
    for word in digests.T:
        hashes = mix64(hashes ^ word, level)
    return (hashes % np.uint64(size)).astype(np.int64)


@dataclass(frozen=True)
class PerfectHash:
    """Maps a fixed set of n digests to 0 .. n-1 without collisions, using about 3.3 bits per key.

    Each digest sets a bit in the first level where its position has no collision. Its slot is the
    rank of that bit, i.e. the number of set bits before it.
    """

    bits: bytes
    level_sizes: list[int]

    @classmethod
    def build(cls, digests: np.ndarray) -> PerfectHash:
        """Build the hash function for the given digests, which must be unique."""
        levels = [np.zeros(0, bool)]
        while len(digests):
            size = _BITS_PER_KEY * len(digests)
            positions = _hash_positions(digests, len(levels) - 1, size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            digests = digests[~levels[-1][positions]]
        return cls(
            np.packbits(np.concatenate(levels)).tobytes(), list(map(len, levels[1:]))
        )

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """Look up each digest's slot. An unknown digest gets -1 or another digest's slot."""
        bits = np.unpackbits(np.frombuffer(self.bits, np.uint8)).astype(bool)
        ranks = bits.cumsum() - 1
        slots = np.full(len(digests), -1)
        pending = np.arange(len(digests))
        offset = 0
        for level, size in enumerate(self.level_sizes):
            positions = offset + _hash_positions(digests[pending], level, size)
            found = bits[positions]
            slots[pending[found]] = ranks[positions[found]]
            pending, offset = pending[~found], offset + size
        return slots
