"""From raw documents to token ids in training order.

    spark-submit --py-files formline.zip corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

Each stage takes a session, the output of the previous stage, and the data folder. All stages but
the last preserve their input columns. Null texts are treated as empty, long texts are not
truncated, and empty input produces empty output.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from formline.llm import settings
from formline.llm.bpe import encode_documents, read_ranks
from formline.llm.curriculum import (
    apply_curriculum,
    plan_curriculum,
    build_ramped_schedules,
    with_stored_row_number,
)
from formline.llm.exact_dedup import drop_exact_duplicates
from formline.llm.near_dedup import drop_near_duplicates
from formline.llm.tables import read_documents, read_labels
from formline.llm.toxicity import drop_toxic, fit_toxicity
from formline.session import build_session
from formline.sources.workspace import materialize_with_cleanup


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labelled documents and drop toxic rows, scored independently."""
    model = fit_toxicity(
        read_documents(spark, sf_dir), read_labels(spark, sf_dir, "toxic")
    )
    return drop_toxic(docs, model, settings.TOXICITY_THRESHOLD)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping one row with the largest id. Rows with a null id are kept."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates at a similarity threshold of 0.8, keeping each cluster's smallest id.

    Rows with no words or a null id are always kept.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights and return them in training order.

    Only rows that contain words are sampled, each at most three times.
    """
    schedules = build_ramped_schedules(docs, settings.SOURCE_WEIGHTS)
    return apply_curriculum(docs, plan_curriculum(docs, schedules))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the training position, tokens and checksums of every row, including duplicates."""
    ranks = read_ranks(settings.get_tokenizer_path(settings.RANK_FILE))
    numbered_docs = with_stored_row_number(docs, "sequence")
    return encode_documents(
        numbered_docs, ranks, ["doc_id", "sequence"], checksums=True
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("source_mix", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the folder's documents, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="new folder for the token ids")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
