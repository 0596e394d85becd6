"""Hash-based detection of duplicate keys, so that only their rows need to be shuffled."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formline.operators.keyed import dedup_keep_last
from formline.operators.sieve import bloom_might_contain
from formline.sources.workspace import materialize, short_lived_tables


def may_exceed_key_count(df: DataFrame, keys: Sequence[str], usual: int = 1) -> Column:
    """Return a predicate matching all keys with more than `usual` rows, plus some false positives."""
    key_hash = F.xxhash64(*keys)
    frequent_hashes = (
        df.groupBy(key_hash.alias("hash")).count().filter(F.col("count") > usual)
    )
    with short_lived_tables(df.sparkSession):
        return bloom_might_contain(
            materialize(frequent_hashes.select("hash")), key_hash
        )


def dedup_repeated_keys(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Apply `dedup_keep_last` only to possible duplicates. `df` should be cheap to scan.

    Other rows skip the shuffle, so `aggregates` must leave a single row unchanged, as `max` does.
    """
    may_be_duplicate = may_exceed_key_count(df, keys)
    deduplicated = dedup_keep_last(
        df.filter(may_be_duplicate), keys, order_by, aggregates
    )
    return deduplicated.unionByName(df.filter(~may_be_duplicate))
