"""Size-balanced sharding that keeps groups of documents together, using only Spark SQL."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formline.functions.columns import constant, binary_search_last_true
from formline.llm.joins import row_key, with_documents
from formline.llm.minimax import find_minimax_cuts
from formline.operators.sequences import scan_in_order
from formline.sources.workspace import materialize


def assign_shards(
    docs: DataFrame, shards: int, group_key: Column | None = None, row_overhead: int = 8
) -> DataFrame:
    """Return each row's `doc_id`, `size`, `text_crc32`, `shard` and `slot` within that shard.

    Groups are sorted and split into contiguous ranges that minimise the size of the largest shard.
    Slots are numbered consecutively from 0, ordered by group and then by id. A null text counts as
    zero bytes. Duplicate rows and rows with a null id each get their own slot.

    Args:
        docs: The documents to shard.
        shards: Number of shards. Some are empty only if there are fewer groups than shards.
        group_key: Rows with the same key go to the same shard. Groups are sorted by this key,
            nulls last. Defaults to a digest of the text, which also randomises the corpus order.
        row_overhead: Bytes per row in addition to its UTF-8 text. Must be at least 1.
    """
    return _plan_shards(docs, shards, group_key, row_overhead).drop("key")


def write_shards(
    docs: DataFrame,
    path: str,
    shards: int,
    group_key: Column | None = None,
    row_overhead: int = 8,
) -> None:
    """Write the rows as Parquet to a new `<path>/shard=<n>`, partitioned as in `assign_shards`.

    All input columns are preserved, except that any existing `shard` or `slot` is overwritten. A
    shard may span several files, which are sorted by slot.
    """
    assigned = with_documents(
        _plan_shards(docs, shards, group_key, row_overhead), docs, row_key("text")
    )
    row = (
        F.col("document")
        .withField("shard", F.col("shard"))
        .withField("slot", F.col("slot"))
    )
    output = assigned.select(row.alias("row")).select("row.*")
    output.orderBy("shard", "slot").write.parquet(path, partitionBy="shard")


def _plan_shards(
    docs: DataFrame, shards: int, group_key: Column | None, row_overhead: int
) -> DataFrame:
    if shards < 1 or row_overhead < 1:
        raise ValueError("shards and row_overhead must be at least 1")
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    sized = docs.select(
        "doc_id",
        row_key("text"),
        (F.length(text_bytes).cast("long") + row_overhead).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        (F.sha2(text_bytes, 256) if group_key is None else group_key).alias("group"),
    )
    totals = {"start": F.sum("size"), "row_number": F.count("*")}
    ordered = materialize(
        scan_in_order(sized, [], ["group", "doc_id", "text_crc32"], totals=totals)
    )
    boundaries = materialize(
        ordered.groupBy("group").agg(F.min("start").alias("start")).drop("group")
    )
    total_bytes = ordered.agg(F.sum("size")).first()[0] or 0

    cuts = constant(find_minimax_cuts(boundaries, total_bytes, shards), "array<long>")
    shard = binary_search_last_true(
        shards, lambda i: F.try_element_at(cuts, i) <= F.col("start")
    )
    assigned = ordered.withColumn("shard", shard)
    # Small enough to broadcast: one row per shard.
    first_rows = F.broadcast(
        assigned.groupBy("shard").agg(F.min("row_number").alias("first_row"))
    )
    slot = (F.col("row_number") - F.col("first_row")).alias("slot")
    return assigned.join(first_rows, "shard").select(
        "key", "doc_id", "size", "text_crc32", "shard", slot
    )
