"""Tests for word hashing, shingling and SuperMinHash signatures."""

from __future__ import annotations

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from formline.llm.superminhash import EMPTY_SLOT, FRACTION_BITS, superminhash
from formline.llm.words import (
    WHITESPACE_TRANSLATION,
    RaggedIntArray,
    hash_words,
    mix64,
    shingle_sets,
)
from tests.llm.support import plain_words

FRAGMENTS = [
    "a",
    "A",
    "é",
    "É",
    " ",
    "\n",
    "\x0b",
    "\x00",
    "\x1c",
    " ",
    "b" * 7,
    "c" * 61,
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=6
)


@given(TEXTS_STRATEGY)
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashed = hash_words([text.encode() for text in texts], WHITESPACE_TRANSLATION)
    words = [word for text in texts for word in plain_words(text)]
    assert hashed.sizes.tolist() == [len(plain_words(text)) for text in texts]
    assert (
        len(set(zip(words, hashed.values)))
        == len(set(words))
        == len(set(hashed.values))
    )


@given(TEXTS_STRATEGY)
def test_shingle_set_overlaps_match_word_ngram_overlaps(texts):
    ngram_sets = [
        {tuple(words[i : i + 3]) for i in range(max(len(words) - 2, 1)) if words}
        for words in map(plain_words, texts)
    ]
    hash_sets = [
        set(hashes)
        for hashes in shingle_sets([text.encode() for text in texts], 3).lists()
    ]
    overlaps = [
        [len(a & b) for a in sets for b in sets] for sets in (hash_sets, ngram_sets)
    ]
    assert overlaps[0] == overlaps[1]


def test_early_termination_matches_full_permutation_signature():
    sizes = np.array([0, 1, 2, 9, 200])
    sets = RaggedIntArray(mix64(np.arange(sizes.sum(), dtype=np.uint64)), sizes)
    num_slots = 16
    for elements, signature in zip(sets.lists(), superminhash(sets, num_slots)):
        expected = [EMPTY_SLOT] * num_slots
        for element in elements:
            slots = list(range(num_slots))
            for rank in range(num_slots):
                high_bits, fraction = divmod(
                    int(mix64(np.array([element]), rank)[0]), 2**FRACTION_BITS
                )
                swap_index = rank + high_bits * (num_slots - rank) // 2 ** (
                    64 - FRACTION_BITS
                )
                slots[rank], slots[swap_index] = slots[swap_index], slots[rank]
                candidate = rank * 2**FRACTION_BITS + fraction
                expected[slots[rank]] = min(expected[slots[rank]], candidate)
        assert signature.tolist() == expected


def test_jaccard_estimate_has_lower_variance_than_standard_minhash():
    num_trials, num_slots = 1500, 64
    unions = mix64(np.arange(num_trials * 40, dtype=np.uint64)).reshape(num_trials, 40)
    left_signatures, right_signatures = (
        superminhash(
            RaggedIntArray(subsets.reshape(-1), np.full(num_trials, 30)), num_slots
        )
        for subsets in (unions[:, :30], unions[:, 10:])
    )
    estimates = (left_signatures == right_signatures).mean(axis=1)
    assert abs(estimates.mean() - 0.5) < 0.01
    assert estimates.var() < 0.7 * 0.25 / num_slots
