"""Tests for I-Match fingerprints."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from formline.llm.__main__ import main
from formline.llm.fingerprints import build_lexicon, likeness, with_fingerprint
from formline.llm.tables import read_documents
from tests.llm.support import (
    EDGE_CASE_ROWS,
    row_counts,
    documents,
    random_text,
    table,
    words,
)

TEXTS = [random_text(number) for number in range(300)]


@pytest.fixture(scope="module")
def lexicon(spark):
    return build_lexicon(documents(spark, TEXTS), min_idf=3.0, max_idf=5.5)


def compute_similarities(spark, lexicon, pairs):
    df = spark.createDataFrame(pairs, "one string, other string").coalesce(1)
    df = with_fingerprint(
        with_fingerprint(df, lexicon, "one", "a"), lexicon, "other", "b"
    )
    return df.select(likeness("a", "b").alias("likeness")).toPandas().likeness


def test_lexicon_contains_terms_within_idf_range(lexicon):
    doc_frequencies = Counter(word for text in TEXTS for word in set(text.split()))
    idfs = sorted(math.log(len(TEXTS) / count) for count in doc_frequencies.values())
    actual = sorted(row.idf for row in lexicon.collect())
    assert actual == pytest.approx([idf for idf in idfs if 3.0 <= idf <= 5.5])


def test_fingerprint_ignores_word_order_case_punctuation_and_out_of_lexicon_terms(
    spark, lexicon
):
    perturbed_text = (
        ", ".join(reversed(words(7, 120))).replace("k", "K") + " ba ba unheardof"
    )
    pairs = [
        (TEXTS[7], perturbed_text),
        (None, " ... "),
        ("ba de", "fi go"),
        (TEXTS[7], ""),
    ]
    assert compute_similarities(spark, lexicon, pairs).tolist() == [1, 1, 0, 0]


def test_similarity_decreases_as_more_words_are_replaced(spark, lexicon):
    pairs = [
        (
            TEXTS[i],
            " ".join(words(i, 120 - num_replaced) + words(i + 100, num_replaced)),
        )
        for num_replaced in (6, 60, 120)
        for i in range(100)
    ]
    few_replaced, half_replaced, all_replaced = (
        compute_similarities(spark, lexicon, pairs)
        .to_numpy()
        .reshape(3, -1)
        .mean(axis=1)
    )
    assert few_replaced > 0.8 and 0.25 < half_replaced < 0.45 and all_replaced < 0.03


def test_broadcast_and_join_give_same_fingerprints_for_edge_case_rows(spark, lexicon):
    docs = table(spark, EDGE_CASE_ROWS)
    broadcast_df = with_fingerprint(docs, lexicon, output="score")
    joined_df = with_fingerprint(docs, lexicon, output="score", max_broadcast_terms=0)
    assert broadcast_df.columns == docs.columns and row_counts(
        broadcast_df
    ) == row_counts(joined_df)
    assert sorted(row_counts(broadcast_df, "score").values()) == [1, 1, 1, 1, 1, 3, 4]


def test_empty_corpus_yields_empty_lexicon_that_still_distinguishes_texts(spark):
    empty_df = documents(spark, [])
    lexicon = build_lexicon(empty_df)
    assert lexicon.isEmpty() and with_fingerprint(empty_df, lexicon).isEmpty()
    assert compute_similarities(
        spark, lexicon, [("a b", "b a"), ("a", "b")]
    ).tolist() == [1, 0]


def test_cli_writes_one_fingerprint_per_text(spark, sample_dir, tmp_path):
    main(["fingerprints", "--data", sample_dir, "--output", f"{tmp_path}/out"])
    docs = read_documents(spark, sample_dir)
    actual = row_counts(
        spark.read.parquet(f"{tmp_path}/out").join(docs, "doc_id"),
        "text",
        "fingerprint",
    )
    assert sorted(actual.values()) == sorted(row_counts(docs, "text").values())
