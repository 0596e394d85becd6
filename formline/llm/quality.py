"""Document quality scoring with a factorisation machine over word, structure and metadata features.

Low-rank interactions let the effect of one feature depend on the others. For example, a low ratio
of distinct words is normal in a long text but indicates spam in a short one.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formline.llm.batches import map_text_batches, apply_text_udf
from formline.llm.factorisation import (
    FactorisationMachine,
    SparseRows,
    fit_factorisation_machine,
)
from formline.llm.joins import sample_labelled_documents
from formline.llm.logistic import sigmoid
from formline.llm.words import (
    WHITESPACE_TRANSLATION,
    RaggedIntArray,
    concatenated_ranges,
    hash_words,
)

# Character classes used for ratio features: uppercase, digits, prose punctuation, other symbols.
_PROSE_PUNCTUATION = ".,;:'\"?-()"
_CHARACTER_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    _PROSE_PUNCTUATION.encode(),
    string.punctuation.encode().translate(None, _PROSE_PUNCTUATION.encode()),
)
_NUM_STATISTICS = len(_CHARACTER_CLASSES) + 7
_MAX_Z_SCORE = 6.0
_EXAMPLE_SCHEMA = "key long, label int, categories array<int>, words array<int>, statistics array<double>"


@dataclass(frozen=True)
class QualitySettings:
    """Feature configuration and training hyperparameters for the quality classifier.

    Attributes:
        metadata: SQL expressions over a document row, each treated as a categorical feature.
        max_examples: Maximum number of labelled documents to train on. Their features are
            collected to the driver, at about 1 KB for a typical document.
        word_buckets: Number of hash buckets for word features.
        metadata_buckets: Number of hash buckets for categorical features.
        rank: Number of latent factors per feature.
        steps: Number of gradient descent mini-batches.
        learning_rate: AdaGrad learning rate.
        penalty: L2 penalty per mini-batch.
    """

    metadata: Sequence[str] = ()
    max_examples: int = 20_000
    word_buckets: int = 1 << 15
    metadata_buckets: int = 1 << 12
    rank: int = 8
    steps: int = 600
    learning_rate: float = 0.1
    penalty: float = 0.02


@dataclass(frozen=True)
class _RawFeatures:
    """Per-text features: distinct word buckets, metadata buckets and unscaled statistics."""

    words: RaggedIntArray
    categories: np.ndarray
    statistics: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """A factorisation machine with the means and standard deviations that scale its statistics."""

    settings: QualitySettings
    means: np.ndarray
    spreads: np.ndarray
    machine: FactorisationMachine

    def scores(self, texts: list[bytes], categories: pa.ListArray) -> np.ndarray:
        """Return the probability that each text is high quality."""
        features = _extract_features(texts, categories, self.settings)
        return sigmoid(
            self.machine.logits(_encode_features(features, self.means, self.spreads))
        )


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> QualityModel:
    """Train on `docs` joined to `labels` on `doc_id`, where `label` is 1 for high quality, else 0.

    Null labels are ignored and duplicate rows count once. The model is independent of row order
    and partitioning. Unless both classes are present, every text is scored with the smoothed
    positive rate, which is 0.5 when there are no examples.
    """

    def featurise_batch(texts: list[bytes], batch: pa.RecordBatch) -> dict:
        features = _extract_features(texts, batch["categories"], settings)
        passthrough_cols = {
            name: batch[name] for name in ("key", "label", "categories")
        }
        feature_cols = {
            "words": features.words.lists(),
            "statistics": list(features.statistics),
        }
        return passthrough_cols | feature_cols

    inputs = docs.select(
        "doc_id", "text", _hash_metadata_features(settings).alias("categories")
    )
    sample = sample_labelled_documents(inputs, labels, settings.max_examples)
    keyed = sample.withColumn("key", F.xxhash64("doc_id", "text", "categories"))
    deduped = map_text_batches(keyed, featurise_batch, _EXAMPLE_SCHEMA).dropDuplicates(
        ["key"]
    )
    examples = deduped.toArrow().sort_by("key")

    words = examples["words"].combine_chunks()
    features = _RawFeatures(
        RaggedIntArray(words.flatten().to_numpy(), words.value_lengths().to_numpy()),
        _to_matrix(examples["categories"].combine_chunks(), len(settings.metadata)),
        _to_matrix(examples["statistics"].combine_chunks(), _NUM_STATISTICS),
    )
    train_stats = (
        features.statistics if len(examples) else np.zeros((1, _NUM_STATISTICS))
    )
    means = train_stats.mean(axis=0)
    stds = np.maximum(train_stats.std(axis=0), 0.01)
    machine = fit_factorisation_machine(
        _encode_features(features, means, stds),
        examples["label"].to_numpy(),
        _NUM_STATISTICS + settings.metadata_buckets + settings.word_buckets,
        settings.rank,
        settings.steps,
        settings.learning_rate,
        settings.penalty,
    )
    return QualityModel(settings, means, stds, machine)


def quality_score(model: QualityModel) -> Column:
    """Return the probability that a row is high quality, using only `text` and the model metadata.

    A null text is scored as an empty string, and null metadata is treated as its own category.
    """
    return apply_text_udf(
        model.scores, "double", "text", _hash_metadata_features(model.settings)
    )


def _hash_metadata_features(settings: QualitySettings) -> Column:
    """Hash the metadata to feature indices, offset to follow the statistics features."""
    hashes = [
        F.xxhash64(F.lit(expr), F.expr(expr).cast("string"))
        for expr in settings.metadata
    ]
    buckets = [
        F.pmod(value, F.lit(settings.metadata_buckets)) + _NUM_STATISTICS
        for value in hashes
    ]
    return F.array(*buckets).cast("array<int>")


def _to_matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), width)


def _extract_features(
    texts: list[bytes], categories: pa.ListArray, settings: QualitySettings
) -> _RawFeatures:
    words = hash_words(texts, WHITESPACE_TRANSLATION)
    buckets = (words.values % settings.word_buckets).astype(np.int32)
    return _RawFeatures(
        RaggedIntArray(
            _NUM_STATISTICS + settings.metadata_buckets + buckets, words.sizes
        ).distinct(),
        _to_matrix(categories, len(settings.metadata)),
        _compute_text_statistics(texts, words),
    )


def _compute_text_statistics(texts: list[bytes], words: RaggedIntArray) -> np.ndarray:
    """Compute per-text log lengths and square roots of repetition and character class ratios."""
    lines = [text.split(b"\n") for text in texts]
    sizes = np.array(list(map(len, texts)))
    line_counts = np.array(list(map(len, lines)))
    word_counts = np.maximum(words.sizes, 1)
    prev_words = np.roll(words.values, 1)
    prev_words[(words.sizes.cumsum() - words.sizes)[words.sizes > 0]] = 0
    bigrams = RaggedIntArray(3 * prev_words + words.values, words.sizes)

    lengths = [words.sizes, sizes / word_counts, words.sizes / line_counts]
    ratios = [
        (words.sizes - words.distinct().sizes) / word_counts,
        (words.sizes - bigrams.distinct().sizes) / word_counts,
        words.sums(words.values == prev_words) / word_counts,
        1 - np.array([len(set(text_lines)) for text_lines in lines]) / line_counts,
        *[
            (sizes - [len(text.translate(None, chars)) for text in texts])
            / np.maximum(sizes, 1)
            for chars in _CHARACTER_CLASSES
        ],
    ]
    return np.vstack([np.log1p(lengths), np.sqrt(ratios)]).T


def _encode_features(
    features: _RawFeatures, means: np.ndarray, stds: np.ndarray
) -> SparseRows:
    """Encode the model input: clipped z-scores, one-hot categories and L2-normalised words."""
    words = features.words
    categories = features.categories
    num_fixed = _NUM_STATISTICS + categories.shape[1]
    sizes = num_fixed + words.sizes
    rows = SparseRows(
        np.empty(sizes.sum(), np.int32), np.ones(sizes.sum(), np.float32), sizes
    )

    fixed_idx = rows.starts[:, None] + np.arange(num_fixed)
    z_scores = (features.statistics - means) / stds
    rows.features[fixed_idx[:, :_NUM_STATISTICS]] = np.arange(_NUM_STATISTICS)
    rows.values[fixed_idx[:, :_NUM_STATISTICS]] = z_scores.clip(
        -_MAX_Z_SCORE, _MAX_Z_SCORE
    )
    rows.features[fixed_idx[:, _NUM_STATISTICS:]] = categories
    word_idx = concatenated_ranges(rows.starts + num_fixed, words.sizes)
    rows.features[word_idx] = words.values
    rows.values[word_idx] = np.repeat(np.maximum(words.sizes, 1) ** -0.5, words.sizes)
    return rows
