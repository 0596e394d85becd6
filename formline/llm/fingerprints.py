"""I-Match fingerprints (Chowdhury et al., 2002) with randomised lexicons (Kolcz et al., 2004).

A document is reduced to its distinct mid-frequency terms, which drops both boilerplate and typos,
and the sorted terms are hashed. Since a single changed term changes that hash, hashes are also
computed over random subsets of the lexicon: a half, a quarter and so on, drawn several times.
The more two documents differ, the smaller the subsets on which their hashes still match.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formline.functions.columns import ColumnOrName, as_column
from formline.llm.batches import map_text_batches, apply_text_udf
from formline.llm.words import (
    PUNCTUATION_TRANSLATION,
    RaggedIntArray,
    hash_words,
    mix64,
    lookup_positions,
    find_run_starts,
)
from formline.operators.keyed import lookup
from formline.sources.workspace import materialize

# Each draw randomly splits the lexicon into subsets of 1/2, 1/4, ... 1/2**SUBSETS_PER_DRAW.
NUM_DRAWS = 8
SUBSETS_PER_DRAW = 12
MIN_TERMS = 5

_EMPTY_SUBSET_HASH = "0" * 8
_SUBSET_OF_BITS = np.array(
    [SUBSETS_PER_DRAW - bits.bit_length() for bits in range(2**SUBSETS_PER_DRAW)],
    np.uint8,
)


def build_lexicon(
    docs: DataFrame, min_idf: float = 3.0, max_idf: float = 9.0
) -> DataFrame:
    """Return the hashed `term`s whose `idf`, ln(documents / document frequency), is in range.

    All rows are counted, including duplicates. Regardless of corpus size, the lexicon has at most
    e**max_idf times as many terms as an average document.
    """

    def count_terms(texts: list[bytes], _: pa.RecordBatch) -> dict:
        terms, doc_freqs = np.unique(
            _hash_distinct_terms(texts).values, return_counts=True
        )
        return {"term": terms.view(np.int64), "holders": doc_freqs}

    term_counts = map_text_batches(
        docs.select("text"), count_terms, "term long, holders long"
    )
    terms = term_counts.groupBy("term").agg(
        F.ln(docs.count() / F.sum("holders")).alias("idf")
    )
    return materialize(terms.filter(F.col("idf").between(min_idf, max_idf)))


def with_fingerprint(
    df: DataFrame,
    lexicon: DataFrame,
    text: str = "text",
    output: str = "fingerprint",
    max_broadcast_terms: int = 8_000_000,
) -> DataFrame:
    """Add the fingerprint of a text column, replacing any existing column named `output`.

    A fingerprint consists of hex fields joined by `-`: the SHA-1 over the full lexicon, which is
    the deduplication key, then a 32-bit hash per subset. It depends only on the text and the
    lexicon. A text with fewer than `MIN_TERMS` lexicon terms falls back to all its terms, so that
    unrelated short texts do not collide. Null texts and texts without terms share one fingerprint.

    A lexicon with more than `max_broadcast_terms` terms is joined instead of broadcast.
    """
    if lexicon.count() > max_broadcast_terms:
        return _with_joined_fingerprint(df, lexicon, text, output)
    sorted_terms = np.sort(
        lexicon.select("term").toArrow()["term"].to_numpy().view(np.uint64)
    )
    fingerprint = apply_text_udf(
        lambda texts: _compute_fingerprints(texts, sorted_terms), "string", text
    )
    return df.withColumn(output, fingerprint)


def likeness(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Estimate the Jaccard similarity J of two texts' terms from their fingerprints; 1 if equal.

    The estimate is rough. In each draw, about log2(1 / (1 - J)) non-empty subsets match.
    """
    matches = F.zip_with(
        F.split(left, "-"),
        F.split(right, "-"),
        lambda x, y: F.when(F.greatest(x, y) != _EMPTY_SUBSET_HASH, x == y),
    )

    def count_matches(acc: Column, is_match: Column) -> Column:
        return F.array(acc[0] + is_match.cast("int"), acc[1] + 1)

    def estimate_jaccard(acc: Column) -> Column:
        matched, compared = (1 - F.pow(0.5, acc[i] / NUM_DRAWS) for i in (0, 1))
        return matched / compared

    similarity = F.aggregate(
        F.array_compact(matches), F.lit([0, 0]), count_matches, estimate_jaccard
    )
    return F.when(as_column(left) == as_column(right), 1.0).otherwise(similarity)


def _hash_distinct_terms(texts: list[bytes]) -> RaggedIntArray:
    return hash_words(texts, PUNCTUATION_TRANSLATION).distinct()


def _compute_fingerprints(texts: list[bytes], lexicon: np.ndarray) -> list[str]:
    terms = _hash_distinct_terms(texts)
    in_lexicon = lookup_positions(lexicon, terms.values) > 0
    selected = terms.select(
        in_lexicon | (terms.sums(in_lexicon) < MIN_TERMS)[terms.owners]
    )
    subset_hashes = np.hstack(
        [_compute_subset_hashes(selected, draw) for draw in range(NUM_DRAWS)]
    ).astype(">u4")
    return [
        f"{hashlib.sha1(doc_terms.astype('<u8')).hexdigest()}-{hashes.tobytes().hex('-', 4)}"
        for doc_terms, hashes in zip(selected.lists(), subset_hashes)
    ]


def _compute_subset_hashes(terms: RaggedIntArray, draw: int) -> np.ndarray:
    """Hash each text's sorted terms per subset of one draw. Hashes are odd, or 0 if empty."""
    term_hashes = mix64(terms.values, draw)
    subsets = _SUBSET_OF_BITS[(term_hashes >> (64 - SUBSETS_PER_DRAW)).view(np.int64)]
    order = np.argsort(subsets, kind="stable")
    subsets = subsets[order]
    doc_indices = terms.owners[order]
    starts = find_run_starts(subsets, doc_indices)
    ranks = np.arange(len(order)) - np.repeat(
        starts, np.diff(starts, append=len(order))
    )
    sums = np.add.reduceat(term_hashes[order] * (2 * ranks + 1).view(np.uint64), starts)

    hashes = np.zeros((len(terms.sizes), SUBSETS_PER_DRAW + 1), np.uint32)
    hashes[doc_indices[starts], subsets[starts]] = (mix64(sums) >> 32) | 1
    return hashes[:, :SUBSETS_PER_DRAW]


def _with_joined_fingerprint(
    df: DataFrame, lexicon: DataFrame, text: str, output: str
) -> DataFrame:
    """Compute the same fingerprints by joining each text to only the lexicon terms it contains."""

    def extract_terms(texts: list[bytes]) -> list[np.ndarray]:
        return [terms.view(np.int64) for terms in _hash_distinct_terms(texts).lists()]

    def fingerprint_batch(texts: list[bytes], lexicon_terms: pa.ListArray) -> list[str]:
        return _compute_fingerprints(
            texts, np.sort(lexicon_terms.flatten().to_numpy().view(np.uint64))
        )

    key = F.sha2(F.coalesce(text, F.lit("")), 256).alias("key")
    terms = df.select(
        key, F.explode(apply_text_udf(extract_terms, "array<long>", text)).alias("term")
    )
    matched_terms = lookup(terms, lexicon.select("term"), ["term"], "left_semi")
    terms_by_text = matched_terms.groupBy("key").agg(
        F.collect_set("term").alias("used")
    )
    joined = lookup(df.select(key, F.struct("*").alias("row")), terms_by_text, ["key"])
    fingerprint = apply_text_udf(
        fingerprint_batch, "string", F.col("row")[text], "used"
    )
    return joined.select(
        F.col("row").withField(output, fingerprint).alias("row")
    ).select("row.*")
