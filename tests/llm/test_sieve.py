"""Tests for the ID Bloom filter and its use to speed up document filtering."""

from __future__ import annotations

from functools import partial

import pytest

from formline.llm import joins
from formline.llm.sieve import MAX_BLOOM_WORDS, may_be_among
from tests.llm.support import row_counts


def ids(spark, *range_args):
    return spark.range(*range_args).toDF("doc_id")


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    filtered = ids(spark, -50_000, 50_000).filter(
        may_be_among(ids(spark, -50_000, 50_000, 10))
    )
    counts = row_counts(filtered.selectExpr("doc_id % 10 = 0 AS is_member"))
    assert counts[True,] == 10_000 and counts[False,] < 900


def test_matches_across_integer_types_but_not_null_ids_or_empty_filter(spark):
    int_ids = spark.createDataFrame([(-7,), (None,)], "doc_id int")
    assert row_counts(int_ids.filter(may_be_among(ids(spark, -7, 0)))) == {(-7,): 1}
    assert row_counts(int_ids.filter(~may_be_among(int_ids))) == {(None,): 1}
    assert int_ids.filter(may_be_among(ids(spark, 0))).isEmpty()


@pytest.mark.parametrize(
    "max_words", [MAX_BLOOM_WORDS, 5, 1], ids=["roomy", "crowded", "saturated"]
)
def test_filtered_documents_do_not_depend_on_bloom_filter_size(
    spark, monkeypatch, max_words
):
    monkeypatch.setattr(
        joins, "may_be_among", partial(may_be_among, max_words=max_words)
    )
    docs = ids(spark, 400).selectExpr(
        "string(doc_id) AS text", "nullif(doc_id, 1) AS doc_id"
    )
    with_duplicate = docs.union(docs.filter("doc_id = 2"))
    keep_condition = "doc_id IS NULL OR doc_id % 3 != 0"
    filtered = joins.filter_kept_documents(
        with_duplicate, with_duplicate.selectExpr("doc_id", f"{keep_condition} AS kept")
    )
    assert filtered.dtypes == docs.dtypes and row_counts(filtered) == row_counts(
        docs.filter(keep_condition)
    )
