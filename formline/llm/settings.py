"""Configuration for the named corpus queries and the corpus pipeline."""

from __future__ import annotations

import os
from datetime import datetime

SOURCE_WEIGHTS = (5, 2, 1)
NUM_SHARDS = 24
NEAR_DUPLICATE_THRESHOLD = 0.85
TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.3
# Categorical features: the log2 bucket of the text size, and whether the text is pure ASCII.
QUALITY_METADATA = (
    "floor(log2(1 + octet_length(coalesce(text, ''))))",
    "octet_length(text) <=> length(text)",
)
# The pages table has no capture timestamp, so this one is used for all of its records.
CAPTURED_AT = datetime(2025, 11, 1)

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"


def get_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(directory, filename)
