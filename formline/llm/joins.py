"""Skew-resistant joins shared by the corpus operators. None sends a hot key to a single task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formline.functions.columns import ColumnOrName
from formline.llm.sieve import may_be_among
from formline.operators.keyed import lookup
from formline.session import get_shuffle_partitions
from formline.sources.workspace import materialize


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select the columns every operator reads: `doc_id` as a long and `text` with null as empty."""
    return docs.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join `rows` to `lookup_df` on a salted, null-safe join key.

    A hash of `salt_by` spreads each key's rows across all partitions, and lookup rows are
    replicated only for the salts that occur. `rows` is scanned twice, so it should be cheap to read.
    """
    num_salts = F.lit(4 * get_shuffle_partitions(rows.sparkSession))
    salted = rows.withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), num_salts).cast("int")
    )
    replicated = lookup(
        salted.select(key, "_salt").distinct(),
        lookup_df,
        [key],
        "inner",
        nulls_equal=True,
    )
    return lookup(salted, replicated, [key, "_salt"], how, nulls_equal=True).drop(
        "_salt"
    )


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the full rows of `docs` whose id is marked `kept` in `decisions`.

    `decisions` has one row per row of `docs`. Rows with the same id and text are deduplicated,
    and all rows with a null id are kept. Only candidates for removal, usually few, are joined.
    """
    id_stats = decisions.filter(F.isnotnull("doc_id")).groupBy("doc_id")
    id_stats = id_stats.agg(F.bool_or("kept").alias("kept"), F.count("*").alias("rows"))
    flagged_ids = materialize(id_stats.filter(~F.col("kept") | (F.col("rows") > 1)))
    is_candidate = may_be_among(flagged_ids)
    candidates = docs.filter(is_candidate)
    retained = candidates.join(flagged_ids.select("doc_id"), "doc_id", "left_anti")
    duplicate_ids = flagged_ids.filter("kept").select("doc_id")
    if not duplicate_ids.isEmpty():
        deduplicated = candidates.join(
            duplicate_ids, "doc_id", "left_semi"
        ).dropDuplicates(["doc_id", "text"])
        retained = retained.union(deduplicated)
    return docs.filter(~is_candidate).union(retained.to(docs.schema))


def row_key(*columns: ColumnOrName) -> Column:
    """Build a `key` from the id and a hash of `columns`, to handle null or duplicate ids."""
    return F.struct("doc_id", F.xxhash64(*columns).alias("content")).alias("key")


def with_documents(plan: DataFrame, docs: DataFrame, key: Column) -> DataFrame:
    """Join `plan` to `docs` on `key`, adding the full matching row as a `document` struct."""
    keyed_docs = docs.select(key, F.struct("*").alias("document")).dropDuplicates(
        ["key"]
    )
    return keyed_docs.join(plan, "key")


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample at most `max_examples` documents with their binary `label`, using a hash of the id.

    Null ids and labels are ignored. An id with several labels takes the maximum.
    """
    valid_labels = labels.select(
        F.col("doc_id").cast("long"), F.col("label").cast("int")
    ).dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(
        (F.max("label") > 0).cast("int").alias("label")
    )
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(max(valid_labels.count(), 1)))
    # The limit bounds the broadcast size, and broadcasting avoids shuffling the texts.
    sampled = (
        valid_labels.filter(bucket < max_examples)
        .orderBy(bucket, "doc_id")
        .limit(max_examples)
    )
    return docs.join(F.broadcast(sampled), "doc_id")
