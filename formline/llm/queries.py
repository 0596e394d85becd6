"""Named queries that run the corpus operators over the full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formline.llm import settings
from formline.llm.bpe import encode_documents, read_ranks
from formline.llm.curriculum import plan_curriculum, build_ramped_schedules
from formline.llm.exact_dedup import find_exact_duplicates
from formline.llm.fingerprints import build_lexicon, with_fingerprint
from formline.llm.joins import salted_join
from formline.llm.near_dedup import NearDuplicateSettings, find_near_duplicates
from formline.llm.quality import QualitySettings, fit_quality_model, quality_score
from formline.llm.sharding import assign_shards
from formline.llm.tables import in_fold, read_documents, read_labels, read_pages
from formline.llm.token_counts import count_tokens
from formline.llm.warc import read_records, write_archive
from formline.sources.workspace import materialize, new_scratch_path


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, identify which of the documents with identical text is kept."""
    return find_exact_duplicates(read_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words a curriculum takes from each document, with training positions."""
    docs = read_documents(spark, data_dir)
    curriculum = plan_curriculum(
        docs, build_ramped_schedules(docs, settings.SOURCE_WEIGHTS)
    )
    usage = curriculum.sequence.groupBy("row_number").agg(
        F.sum("size").alias("taken"),
        F.min("position").alias("first_position"),
        F.max("position").alias("last_position"),
    )
    planned = curriculum.rows.join(usage, "row_number", "left").fillna({"taken": 0})
    return planned.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "first_position",
        "last_position",
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, read it back and return each page's record metadata."""
    archive_dir = new_scratch_path(spark, "archive")
    index = write_archive(
        read_pages(spark, data_dir), archive_dir, settings.CAPTURED_AT
    )
    size = F.length("payload").cast("long")
    records = materialize(
        read_records(index, archive_dir).withColumn("size", size).drop("payload")
    )
    responses = records.filter("record_type = 'response'").select(
        F.col("record_id").alias("stored_in"),
        F.col("page_id").alias("stored_with"),
        F.col("size").alias("payload_bytes"),
    )
    keyed_records = records.withColumn(
        "stored_in", F.coalesce("refers_to", "record_id")
    )
    return salted_join(
        keyed_records, responses, "stored_in", "record_id", "left"
    ).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.when(F.isnotnull("refers_to"), F.col("stored_with")).alias("refers_to"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing bytes and co-locating identical texts."""
    return assign_shards(read_documents(spark, data_dir), settings.NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's I-Match fingerprint using a lexicon built from the full corpus."""
    docs = read_documents(spark, data_dir)
    return with_fingerprint(docs, build_lexicon(docs)).select("doc_id", "fingerprint")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with checksums of its token ids and decoded bytes."""
    ranks = read_ranks(settings.get_tokenizer_path(settings.RANK_FILE))
    docs = read_documents(spark, data_dir)
    return encode_documents(docs, ranks, checksums=True).drop("token_ids")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document's optimal unigram segmentation."""
    model_path = settings.get_tokenizer_path(settings.SENTENCEPIECE_MODEL_FILE)
    return count_tokens(read_documents(spark, data_dir), model_path)


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether the document is kept."""
    dedup_settings = NearDuplicateSettings(threshold=settings.NEAR_DUPLICATE_THRESHOLD)
    return find_near_duplicates(read_documents(spark, data_dir), dedup_settings)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a fifth of the labels from training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(0, 5)
    labels = read_labels(spark, data_dir, "quality").filter(~held_out)
    model = fit_quality_model(
        docs, labels, QualitySettings(metadata=settings.QUALITY_METADATA)
    )
    return _classify_documents(
        docs, held_out, quality_score(model), settings.QUALITY_THRESHOLD
    )


def _classify_documents(
    docs: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
