"""SuperMinHash signatures (Ertl, 2017) and locality-sensitive hashing (LSH) band keys."""

from __future__ import annotations

import numpy as np

from formline.llm.words import RaggedIntArray, mix64

EMPTY_SLOT = np.iinfo(np.uint64).max
FRACTION_BITS = 44
_PICK_BITS = 64 - FRACTION_BITS


def superminhash(sets: RaggedIntArray, length: int) -> np.ndarray:
    """Compute one signature per set.

    Two signatures agree in a slot with probability equal to the Jaccard similarity of their sets.

    Each element seeds its own random permutation of the slots and generates the candidate value
    `rank + fraction` for its rank-th slot. No element uses a rank twice, so different slots tend to
    take their minimum from different elements, which lowers the variance for small sets. Each step
    is vectorised across all elements. A set stops early once all of its slots are filled, since
    later ranks can only give larger values; for a large set this happens after the first step.
    """
    signatures = np.full((len(sets.sizes), length), EMPTY_SLOT)
    swap_idx, candidates = _draw_slot_candidates(sets.values, 0, length)
    is_active = _update_signatures(signatures, sets.owners, swap_idx, candidates)

    elements = sets.values[is_active]
    set_ids = sets.owners[is_active]
    rows = np.arange(len(elements))
    permutations = np.tile(
        np.arange(length, dtype=np.min_scalar_type(length)), (len(elements), 1)
    )
    permutations[rows, swap_idx[is_active]] = 0
    for rank in range(1, length):
        if not len(rows):
            break
        swap_idx, candidates = _draw_slot_candidates(elements, rank, length)
        is_active = _update_signatures(
            signatures, set_ids, permutations[rows, swap_idx], candidates
        )
        permutations[rows, swap_idx] = permutations[rows, rank]
        rows = rows[is_active]
        elements = elements[is_active]
        set_ids = set_ids[is_active]
    return signatures


def _draw_slot_candidates(
    elements: np.ndarray, rank: int, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's next Fisher-Yates swap index and its candidate value for that slot."""
    hashes = mix64(elements, rank)
    swap_idx = rank + (
        (hashes >> FRACTION_BITS).astype(np.int64) * (length - rank) >> _PICK_BITS
    )
    return swap_idx, (hashes & (2**FRACTION_BITS - 1)) | (rank << FRACTION_BITS)


def _update_signatures(
    signatures: np.ndarray,
    set_ids: np.ndarray,
    slots: np.ndarray,
    candidates: np.ndarray,
) -> np.ndarray:
    """Update slot minimums in place; return whether each element's set still has empty slots."""
    np.minimum.at(
        signatures.reshape(-1), set_ids * signatures.shape[1] + slots, candidates
    )
    return (signatures == EMPTY_SLOT).any(axis=1)[set_ids]


def compute_band_keys(signatures: np.ndarray, band_rows: int) -> np.ndarray:
    """Hash each band of `band_rows` slots, seeded by band index so that bands do not share keys."""
    bands = signatures.reshape(
        len(signatures), signatures.shape[1] // band_rows, band_rows
    )
    keys = mix64(np.arange(bands.shape[1], dtype=np.uint64))
    for row in range(band_rows):
        keys = mix64(keys ^ bands[:, :, row])
    return keys.view(np.int64)
