"""End-to-end tests for the corpus pipeline."""

from __future__ import annotations

import hashlib
from collections import Counter
from urllib.parse import urlparse

import pyarrow.parquet as pq

import corpus_pipeline
from formline.llm.tables import read_documents
from formline.sources.workspace import materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    row_counts,
    documents,
    create_labels_df,
    random_text,
    table,
)


def test_each_stage_removes_only_the_expected_rows(spark, tmp_path):
    clean = {
        (doc_id, random_text(doc_id), "abc"[doc_id % 3]) for doc_id in range(100, 250)
    }
    # "snarkle" is a made-up insult for this test.
    toxic = {
        (doc_id, f"snarkle {random_text(doc_id, 60)} snarkle", "a")
        for doc_id in range(300, 340)
    }
    duplicates = {(99, random_text(100).replace("a", "A"), "c"), (1, None, "a")}
    near_duplicates = {(400, f"{random_text(101)} the end", "c")}
    rows = {*EDGE_CASE_ROWS, *clean, *toxic, *duplicates, *near_duplicates}
    table(spark, [*rows, EDGE_CASE_ROWS[3]]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels = create_labels_df(
        spark,
        [
            (doc_id, int(doc_id >= 300))
            for doc_id in (*range(100, 220), *range(300, 330))
        ],
    )
    labels.toDF("doc_id", "toxic").write.parquet(f"{tmp_path}/labels.parquet")

    outputs = [read_documents(spark, str(tmp_path))]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], str(tmp_path))))
    raw, non_toxic, exact_deduped, near_deduped, mixed, encoded = outputs

    assert all(output.dtypes == raw.dtypes for output in outputs[:-1])
    assert row_counts(non_toxic) == row_counts(
        table(spark, [*(rows - toxic), EDGE_CASE_ROWS[3]])
    )
    assert row_counts(exact_deduped) == row_counts(
        table(spark, rows - toxic - duplicates)
    )
    assert row_counts(near_deduped) == row_counts(
        table(spark, rows - toxic - duplicates - near_duplicates)
    )
    sample_counts = row_counts(mixed)
    assert (
        set(sample_counts) < set(row_counts(near_deduped))
        and max(sample_counts.values()) == 3
    )
    files = sorted(urlparse(uri).path for uri in mixed.inputFiles())
    stored_rows = [row for path in files for row in pq.read_table(path).to_pylist()]
    assert row_counts(encoded, "sequence", "doc_id", "decoded_sha256") == Counter(
        (i, row["doc_id"], hashlib.sha256(row["text"].encode()).hexdigest())
        for i, row in enumerate(stored_rows)
    )


def test_tokenize_accepts_unmaterialized_input(spark):
    encoded = corpus_pipeline.tokenize(
        spark, table(spark, EDGE_CASE_ROWS[:-1]), "unused"
    )
    ordered_ids = [row.doc_id for row in encoded.orderBy("sequence").collect()]
    assert ordered_ids == [doc_id for doc_id, _, _ in EDGE_CASE_ROWS[:-1]]


def test_empty_input_yields_empty_output(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    create_labels_df(spark, []).toDF("doc_id", "toxic").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    encoded = corpus_pipeline.run(spark, str(tmp_path))
    checksum_columns = ["ids_sha256", "decoded_sha256"]
    assert encoded.columns == [
        "doc_id",
        "sequence",
        "n_tokens",
        "token_ids",
        *checksum_columns,
    ]
    assert encoded.isEmpty()
