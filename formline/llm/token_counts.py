"""Count unigram tokens without materializing them, using a Viterbi pass with no backpointers.

Counts match SentencePiece's unigram encoder, including its tie-breaking. A path replaces another
only if it scores strictly higher, so ties go to the path with the longer last piece. Scores
accumulate in single precision and are reset to zero whenever their magnitude exceeds 100,000.
With byte fallback, an unknown character counts as one token per byte; otherwise a run of unknown
characters counts as one token.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from formline.llm.batches import map_text_batches
from formline.llm.joins import select_id_and_text
from formline.llm.unigram import SEPARATOR, SPACE_MARK, PieceMatcher
from formline.llm.words import find_run_starts

_SCORE_LIMIT = np.float32(100_000)
_SLICE_BYTES = 4 << 20
_SEGMENT_CHARS = 2048
_SPECULATIVE_PASSES = 3


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Return `doc_id` and `n_tokens` for every row, including duplicates and rows with a null id.

    Null or empty text has zero tokens. `model_path` is a SentencePiece model file on the driver.
    Its normalizer is applied, and its pieces and scores are read as a unigram vocabulary.
    """
    counter = TokenCounter(Path(model_path).read_bytes())

    def count_batch(texts: list[bytes], batch: pa.RecordBatch) -> dict:
        return {"doc_id": batch["doc_id"], "n_tokens": counter.count(texts)}

    return map_text_batches(
        select_id_and_text(docs),
        count_batch,
        "doc_id long, n_tokens long",
        _SLICE_BYTES,
    )


@dataclass
class TokenCounter:
    """Vectorized token counter that advances every text in a batch by one character per step."""

    model: bytes

    def count(self, texts: list[bytes]) -> np.ndarray:
        """Return the number of tokens in each text.

        Long texts are split at boundaries that no piece spans. A segment depends on earlier ones
        only through the rounding of its initial score, so all segments run speculatively from an
        estimated score and the mispredicted ones are recomputed. If this does not converge, each
        text's remaining segments are processed sequentially.
        """
        normalized = (
            self._normaliser.normalize(text.decode(errors="replace")) for text in texts
        )
        lattice = _Lattice(self._matcher, normalized)
        starts, lengths, text_ids = lattice.segments()
        continuations = np.flatnonzero(text_ids[1:] == text_ids[:-1]) + 1
        start_scores, end_scores = np.zeros((2, len(starts)), np.float32)
        counts = np.zeros(len(starts))
        pending = np.arange(len(starts))
        passes = 0
        while len(pending):
            order = pending[np.argsort(-lengths[pending])]
            end_scores[order], counts[order] = lattice.best_paths(
                starts[order], lengths[order], start_scores[order]
            )
            pending = continuations[
                start_scores[continuations] != end_scores[continuations - 1]
            ]
            passes = passes + 1
            if passes >= _SPECULATIVE_PASSES:
                pending = pending[find_run_starts(text_ids[pending])]
            start_scores[pending] = end_scores[pending - 1]
        return np.bincount(text_ids, counts, len(texts)).astype(np.int64)

    @cached_property
    def _matcher(self) -> PieceMatcher:
        return PieceMatcher(self.model)

    @cached_property
    def _normaliser(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model)


class _Lattice:
    """Piece matches at every character of a batch of normalized, separator-terminated texts."""

    def __init__(self, matcher: PieceMatcher, texts: Iterable[str]) -> None:
        encoded = b"".join(
            text.replace(SPACE_MARK, " ").encode() + SEPARATOR for text in texts
        )
        buffer = np.frombuffer(encoded or SEPARATOR, np.uint8)
        is_lead_byte = (buffer & 0xC0) != 0x80
        lead_bytes = buffer[is_lead_byte]
        self._matcher = matcher
        self._pieces = matcher.longest_pieces(buffer)[is_lead_byte]
        self._ends = np.flatnonzero(lead_bytes == SEPARATOR[0])
        self._unknown = matcher.opens_unknown[self._pieces]
        extra_bytes = (
            (lead_bytes >= 0xC0).astype(np.uint8)
            + (lead_bytes >= 0xE0)
            + (lead_bytes >= 0xF0)
        )
        self._extra_tokens = extra_bytes * self._unknown

    def segments(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split at boundaries shared by all paths; return segment starts, lengths and text ids."""
        positions = np.arange(len(self._pieces), dtype=np.int32)
        max_ends = np.maximum.accumulate(
            positions + self._matcher.lengths[self._pieces]
        )
        boundaries = positions[1:][
            (max_ends[:-1] == positions[1:]) & ~self._unknown[1:]
        ]
        split_points = boundaries[find_run_starts(boundaries // _SEGMENT_CHARS)]
        starts = np.union1d(split_points, np.append(0, self._ends[:-1] + 1))
        text_ids = np.searchsorted(self._ends, starts)
        lengths = (
            np.minimum(np.append(starts[1:], len(positions)), self._ends[text_ids])
            - starts
        )
        return starts[lengths > 0], lengths[lengths > 0], text_ids[lengths > 0]

    def best_paths(
        self, starts: np.ndarray, lengths: np.ndarray, start_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each segment's final score and token count. Segments must be sorted longest first.

        Row k of the frontier holds each segment's best path to k characters ahead: its score and
        its packed count, which is twice the token count, plus one if the path ends in a run of
        unknown characters.
        """
        matcher = self._matcher
        num_rows = len(self._matcher.scores) + 1
        scores = np.full((num_rows, len(starts)), -np.inf, np.float32)
        packed_counts = np.zeros((num_rows, len(starts)), np.int32)
        scores[0], lookahead = start_scores, 0
        for step, num_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0])).tolist()
        ):
            positions = starts[:num_active] + step
            pieces = self._pieces.take(positions).astype(np.intp)
            max_length = int(matcher.lengths.take(pieces).max())
            lookahead = max(lookahead - 1, max_length)
            best_scores = scores[: lookahead + 1, :num_active]
            best_counts = packed_counts[: lookahead + 1, :num_active]
            best_scores -= best_scores[0] * (np.abs(best_scores[0]) > _SCORE_LIMIT)

            candidate_scores = (
                matcher.scores[:max_length].take(pieces, axis=1) + best_scores[0]
            )
            current_scores = best_scores[1 : max_length + 1]
            current_counts = best_counts[1 : max_length + 1]
            is_better = candidate_scores > current_scores
            np.maximum(current_scores, candidate_scores, out=current_scores)
            deltas = (best_counts[0] & -2) + 2 - current_counts
            deltas[0] += self._unknown_tallies(positions, best_counts[0])
            current_counts += deltas * is_better
            best_scores[:-1], best_counts[:-1], best_scores[-1] = (
                best_scores[1:],
                best_counts[1:],
                -np.inf,
            )
        return scores[0], packed_counts[0] // 2

    def _unknown_tallies(
        self, positions: np.ndarray, prev_counts: np.ndarray
    ) -> np.ndarray:
        """Return the packed-count adjustment for a single-character token; 0 if it is known."""
        if self._matcher.byte_fallback:
            return 2 * self._extra_tokens.take(positions)
        return self._unknown.take(positions) * (1 - 2 * (prev_counts & 1))
