"""Tests for Kneser-Ney models and toxicity scoring. The insults are made up for these tests."""

from __future__ import annotations

import os

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from formline.llm import queries
from formline.llm.words import RaggedIntArray
from tests.llm.support import table, words

INSULTS = ["grumblewit", "snarkle", "blorty"]


def make_toxic_text(seed, insults=INSULTS):
    tokens = words(seed, 120)
    tokens[10::40] = insults
    return " ".join(tokens)


@given(
    st.lists(st.lists(st.integers(-9, 9), max_size=8), max_size=5), st.integers(1, 5)
)
def test_max_sliding_window_sum_matches_brute_force(rows, window_size):
    ragged_array = RaggedIntArray(
        np.array(sum(rows, []), int), np.array(list(map(len, rows)), int)
    )
    assert ragged_array.largest_sums(window_size).tolist() == [
        max(
            sum(row[start : start + window_size])
            for start in range(max(len(row) - window_size, 0) + 1)
        )
        for row in rows
    ]
