"""A Bloom filter on document ids, used before a join to avoid shuffling texts that cannot match."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formline.operators.sieve import MAX_BLOOM_WORDS, bloom_might_contain


def may_be_among(ids: DataFrame, max_words: int = MAX_BLOOM_WORDS) -> Column:
    """Return a predicate that is true for every `doc_id` in `ids`, false for null and most others.

    False positives are possible, so an exact join must follow. If the ids would saturate a filter
    of `max_words`, none is built and every non-null id passes. `ids` is scanned twice, so it should
    be cheap to read.
    """
    id_hash = F.xxhash64(F.col("doc_id").cast("long"))
    return F.isnotnull("doc_id") & bloom_might_contain(
        ids.select(id_hash), id_hash, max_words
    )
