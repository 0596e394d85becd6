"""Exact deduplication using a minimal perfect hash of previously seen digests.

Texts are equal if they are identical after lower-casing A-Z. An index stores the distinct SHA-256
digests of historical documents in shards of bounded size. Each shard is one row: a perfect hash
and, for each slot, the full digest and the id of its canonical document (the copy to keep). The
index is an ordinary table, so it can be persisted and reused for later batches.
"""

from __future__ import annotations

import hashlib
import math
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formline.llm.batches import map_text_batches, apply_text_udf
from formline.llm.joins import select_id_and_text, filter_kept_documents, salted_join
from formline.llm.perfect_hash import PerfectHash, to_digest_matrix
from formline.llm.sieve import may_be_among
from formline.session import get_shuffle_partitions
from formline.sources.workspace import materialize, materialize_with_cleanup

DIGESTS_PER_TASK = 250_000

_INDEX_SCHEMA = (
    "shard int, shard_count int, bits binary, level_sizes array<long>, "
    "digests binary, winners array<long>"
)


def build_digest_index(
    history: DataFrame, digests_per_task: int = DIGESTS_PER_TASK
) -> DataFrame:
    """Build the digest index of `history`. The largest `doc_id` for each text is canonical."""
    return _build_sharded_index(
        materialize(_aggregate_by_digest(_compute_digests(history))), digests_per_task
    )


def find_exact_duplicates(
    docs: DataFrame,
    history: DataFrame | None = None,
    index: DataFrame | None = None,
    digests_per_task: int = DIGESTS_PER_TASK,
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each row.

    A text found in the history is a duplicate of the history's canonical document. Other texts are
    deduplicated within `docs`, keeping the largest id. Every duplicate is then compared byte by
    byte with its canonical document, so a hash collision cannot drop a text. `group_size` counts
    rows of `docs`.

    Null and empty texts form one group. Repeated rows are each counted and get the same result. A
    row with a null id cannot be looked up, so it is kept as a group of one with a null `keep_id`.

    Args:
        docs: The documents to deduplicate.
        history: Documents that take precedence. By default `docs` is its own history.
        index: A prebuilt index of `history`, if available.
        digests_per_task: Approximate number of digests per index shard and per lookup task.
    """
    if index is not None and history is None:
        raise ValueError(
            "an index needs its history, from which the winners' texts are read"
        )

    def compute_results() -> DataFrame:
        rows = materialize(_compute_digests(docs))
        digest_groups = materialize(_aggregate_by_digest(rows))
        texts = select_id_and_text(docs)
        if history is None:
            shards = _build_sharded_index(digest_groups, digests_per_task)
        else:
            shards = (
                build_digest_index(history, digests_per_task)
                if index is None
                else index
            )
            texts = texts.union(select_id_and_text(history))
        keep_ids = _look_up_keep_ids(digest_groups, shards, digests_per_task)
        matched = salted_join(
            rows.filter(F.isnotnull("doc_id")), keep_ids, "digest", "doc_id"
        )
        verified = _verify_duplicates(materialize(matched), texts)
        null_id_rows = rows.filter(F.isnull("doc_id")).withColumn(
            "group_size", F.lit(1)
        )
        return verified.unionByName(null_id_rows, allowMissingColumns=True).select(
            "doc_id",
            "keep_id",
            "group_size",
            F.equal_null("doc_id", "keep_id").alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )

    return materialize_with_cleanup(docs.sparkSession, compute_results)


def drop_exact_duplicates(
    docs: DataFrame, history: DataFrame | None = None, index: DataFrame | None = None
) -> DataFrame:
    """Return the full rows that `find_exact_duplicates` keeps. Repeated rows appear once."""
    return filter_kept_documents(docs, find_exact_duplicates(docs, history, index))


def _digest_texts(texts: list[bytes]) -> list[bytes]:
    return [hashlib.sha256(text.lower()).digest() for text in texts]


def _compute_digests(docs: DataFrame) -> DataFrame:
    return map_text_batches(
        select_id_and_text(docs),
        lambda texts, rows: {"doc_id": rows["doc_id"], "digest": _digest_texts(texts)},
        "doc_id long, digest binary",
    )


def _aggregate_by_digest(rows: DataFrame) -> DataFrame:
    groups = rows.filter(F.isnotnull("doc_id")).groupBy("digest")
    return groups.agg(
        F.max("doc_id").alias("largest_id"), F.count("*").alias("group_size")
    )


def _shard_id(count: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(count)).cast("int")


def _build_sharded_index(digest_groups: DataFrame, digests_per_task: int) -> DataFrame:
    min_shards = math.ceil(digest_groups.count() / digests_per_task)
    shard_count = max(
        min_shards, 2 * get_shuffle_partitions(digest_groups.sparkSession)
    )

    def build_shard(shard_rows: pa.Table) -> pa.Table:
        digests = to_digest_matrix(shard_rows["digest"])
        perfect_hash = PerfectHash.build(digests)
        slot_order = np.argsort(perfect_hash.slots(digests))
        return pa.table(
            {
                "shard": shard_rows["shard"][:1],
                "shard_count": pa.array([shard_count], pa.int32()),
                "bits": [perfect_hash.bits],
                "level_sizes": [perfect_hash.level_sizes],
                "digests": [digests[slot_order].tobytes()],
                "winners": [shard_rows["largest_id"].to_numpy()[slot_order]],
            }
        )

    sharded = digest_groups.withColumn("shard", _shard_id(shard_count)).groupBy("shard")
    return materialize(sharded.applyInArrow(build_shard, _INDEX_SCHEMA))


def _look_up_keep_ids(
    digest_groups: DataFrame, index: DataFrame, digests_per_task: int
) -> DataFrame:
    """Return each digest's `keep_id`: the canonical id if indexed, otherwise its largest id."""
    shard_count = index.agg(F.max("shard_count")).first()[0] or 1
    # Salt the lookup and replicate each shard when the batch is much larger than the history.
    num_salts = max(
        1, math.ceil(digest_groups.count() / (shard_count * digests_per_task))
    )
    salt = F.pmod(F.hash("digest"), F.lit(num_salts))
    probes = digest_groups.withColumns({"shard": _shard_id(shard_count), "lane": salt})
    replicas = index.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    cogrouped = probes.groupBy("shard", "lane").cogroup(
        replicas.groupBy("shard", "lane")
    )
    return cogrouped.applyInArrow(
        _probe_shard, "digest binary, group_size long, keep_id long"
    )


def _probe_shard(asked: pa.Table, shard: pa.Table) -> pa.Table:
    keep_ids = asked["largest_id"].to_numpy()
    if len(shard):
        digests = to_digest_matrix(asked["digest"])
        perfect_hash = PerfectHash(
            shard["bits"][0].as_py(), shard["level_sizes"][0].as_py()
        )
        slots = perfect_hash.slots(digests)
        is_member = (to_digest_matrix(shard["digests"])[slots] == digests).all(axis=1)
        keep_ids = np.where(
            is_member, shard["winners"][0].values.to_numpy()[slots], keep_ids
        )
    return asked.select(["digest", "group_size"]).append_column(
        "keep_id", pa.array(keep_ids)
    )


def _ascii_lowercase(text: str) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _fetch_candidate_texts(rows: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the distinct id and text pairs for `rows` and their canonical documents."""
    ids = rows.select(F.explode(F.array("doc_id", "keep_id")).alias("doc_id"))
    ids = materialize(ids.distinct())
    return texts.filter(may_be_among(ids)).join(ids, "doc_id", "left_semi").distinct()


def _verify_duplicates(matched: DataFrame, texts: DataFrame) -> DataFrame:
    """Compare each duplicate with its canonical text and split groups whose texts differ."""
    duplicates = matched.filter(F.col("doc_id") != F.col("keep_id"))
    # Join the full corpus only once, to fetch the few texts that need comparing.
    texts = materialize(_fetch_candidate_texts(duplicates, texts))
    pairs = salted_join(
        duplicates, texts.toDF("keep_id", "winning_text"), "keep_id", "doc_id"
    )
    is_mismatch = (F.col("text") != F.col("winning_text")) & (
        _ascii_lowercase("text") != _ascii_lowercase("winning_text")
    )
    collisions = materialize(
        pairs.join(texts, "doc_id").filter(is_mismatch).select("digest").distinct()
    )
    if collisions.isEmpty():
        return matched
    regrouped = _group_by_text(matched.join(collisions, "digest", "left_semi"), texts)
    return matched.join(collisions, "digest", "left_anti").unionByName(regrouped)


def _group_by_text(rows: DataFrame, texts: DataFrame) -> DataFrame:
    """Regroup rows by full text. A digest's canonical document stays canonical for its own text."""
    digest = apply_text_udf(_digest_texts, "binary", "text").alias("digest")
    candidates = _fetch_candidate_texts(rows, texts).select(
        "doc_id", digest, _ascii_lowercase("text").alias("text")
    )
    candidates = materialize(candidates.distinct())
    canonical = rows.select(F.col("keep_id").alias("doc_id"), "digest").distinct()
    canonical = canonical.join(candidates, ["doc_id", "digest"]).selectExpr(
        "text", "doc_id AS winner"
    )
    members = materialize(
        rows.select("doc_id", "digest").join(candidates, ["doc_id", "digest"])
    )
    groups = members.groupBy("text").agg(
        F.max("doc_id").alias("largest"), F.count("*").alias("n")
    )
    groups = groups.join(canonical, "text", "left").select(
        "text",
        F.coalesce("winner", "largest").alias("keep_id"),
        F.col("n").alias("group_size"),
    )
    return salted_join(members, groups, "text", "doc_id").drop("text")
