"""Aho-Corasick automaton for finding all pieces of a SentencePiece vocabulary in a text."""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np

# SentencePiece's whitespace marker and piece type codes.
SPACE_MARK = "▁"
_NORMAL, _USER_DEFINED, _BYTE = 1, 4, 6
# Unknown-character penalty below the lowest piece score, and per-byte user-defined piece bonus.
_UNKNOWN_PENALTY, _USER_BONUS = 10.0, 0.1

# This byte never occurs in valid UTF-8, so no piece can match across it.
SEPARATOR = b"\xff"
_STRIDE = 509


class PieceMatcher:
    """Finds the pieces that start at each position of a text.

    The automaton stores reversed pieces and scans the text right to left. Every piece starting at
    a position is a prefix of the longest one, so a single piece id identifies all matches.

    Attributes:
        scores: Match scores indexed by [length in characters - 1, longest piece id], or -inf if
            there is no match of that length. Piece id 0 means no match. Length one holds the
            unknown-character score if the first character is not itself a piece.
        lengths: Length of each piece in characters; 1 for piece id 0.
        opens_unknown: Whether each piece's first character is out of vocabulary on its own.
        byte_fallback: Whether unknown characters are encoded as byte pieces.
    """

    def __init__(self, model: bytes) -> None:
        entries = list(_read_pieces(model))
        self.byte_fallback = any(piece_type == _BYTE for _, _, piece_type in entries)
        scores = {
            piece: score
            for piece, score, piece_type in entries
            if piece_type == _NORMAL
        }
        unknown_score = min(scores.values(), default=0.0) - _UNKNOWN_PENALTY
        for piece, _, piece_type in entries:
            if piece_type == _USER_DEFINED:
                scores[piece] = _USER_BONUS * (len(piece.encode()) - 1)

        pieces = ["", *scores]
        self.lengths = np.array([len(piece) or 1 for piece in pieces], np.int16)
        self.opens_unknown = np.array([piece[:1] not in scores for piece in pieces])
        self.scores = np.full((self.lengths.max(), len(pieces)), -np.inf, np.float32)
        for piece_id, piece in enumerate(pieces):
            prefixes = (piece[: end + 1] for end in range(len(piece)))
            self.scores[: len(piece), piece_id] = [
                scores.get(prefix, -np.inf) for prefix in prefixes
            ]
        self.scores[0, self.opens_unknown] = unknown_score
        self._build([piece.replace(SPACE_MARK, " ").encode()[::-1] for piece in pieces])

    def _build(self, patterns: list[bytes]) -> None:
        """Number the trie states by depth and merge the failure links into the transition table."""
        pattern_ids = {
            pattern: pattern_id for pattern_id, pattern in enumerate(patterns)
        }
        prefixes = sorted(
            {pattern[:end] for pattern in patterns for end in range(len(pattern) + 1)},
            key=len,
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        children: list[list[tuple[int, int]]] = [[] for _ in prefixes]
        for prefix in prefixes[1:]:
            children[states[prefix[:-1]]].append((prefix[-1], states[prefix]))

        self._depth = len(prefixes[-1])
        self._moves = np.zeros((len(prefixes), 256), np.min_scalar_type(len(prefixes)))
        self._longest = np.zeros(len(prefixes), np.min_scalar_type(len(patterns)))
        failure_links = [0] * len(prefixes)
        for state, prefix in enumerate(prefixes):
            self._longest[state] = (
                pattern_ids.get(prefix) or self._longest[failure_links[state]]
            )
            self._moves[state] = self._moves[failure_links[state]]
            for byte, child in children[state]:
                failure_links[child] = self._moves[state, byte]
                self._moves[state, byte] = child

    def longest_pieces(self, text: np.ndarray) -> np.ndarray:
        """Return the id of the longest piece starting at each byte. `text` must use plain spaces.

        A state depends on no more bytes than the longest piece has, so the scan is vectorized
        over slightly overlapping chunks of the text.
        """
        padding = -len(text) % _STRIDE + self._depth
        padded = np.append(text, np.frombuffer(SEPARATOR * padding, np.uint8))
        windows = np.lib.stride_tricks.sliding_window_view(
            padded, _STRIDE + self._depth
        )
        chunks = np.ascontiguousarray(windows[::_STRIDE].T)
        piece_ids = np.empty(chunks.shape, self._longest.dtype)
        states = np.zeros(chunks.shape[1], self._moves.dtype)
        for step in reversed(range(len(chunks))):
            states = self._moves[states, chunks[step]]
            piece_ids[step] = self._longest[states]
        return piece_ids[:_STRIDE].T.reshape(-1)[: len(text)]


def _read_pieces(model: bytes) -> Iterator[tuple[str, float, int]]:
    """Yield the text, score and type of each piece in a serialized model."""
    for field_number, message in _fields(model):
        if field_number == 1:
            piece = dict(_fields(message))
            (score,) = struct.unpack("<f", piece.get(2, bytes(4)))
            yield piece[1].decode(), score, piece.get(3, _NORMAL)


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            byte, offset = message[offset], offset + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            yield field_number, message[offset : offset + size]
            offset += size
