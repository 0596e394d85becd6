"""Streaming upserts of re-scraped entries into the stored match table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formline.operators.keyed import lookup
from formline.schemas import ENTRY_KEY, MATCH_COLUMNS, fields
from formline.session import run_concurrently
from formline.sources.keyed_table import KeyedTable
from formline.streaming.runner import LiveTable, start_batches
from formline.updates.entries import MatchStore

_RECEIPT_SCHEMA = f"update_id bigint, {fields(ENTRY_KEY, 'string')}"


def stream_upsert_matches(
    matches: DataFrame, updates: DataFrame, folder: str, interval: str | None = None
) -> LiveTable:
    """Merge a stream of updates into a `MatchStore` initialized from `matches`.

    The live table contains the updated entries, each with its count of distinct updates.
    """
    spark = matches.sparkSession
    store = MatchStore(spark, folder)
    store.start_from(matches)
    update_log = KeyedTable(spark, f"{folder}/receipts", _RECEIPT_SCHEMA, ["update_id"])

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        received_df = batch_df.select(*update_log.columns).distinct()
        run_concurrently(
            spark,
            [
                lambda: store.merge(batch_df, batch_label),
                lambda: update_log.upsert(received_df, batch_label),
            ],
        )

    def read_updated_entries() -> DataFrame:
        update_counts = (
            update_log.read().groupBy(*ENTRY_KEY).agg(F.count("*").alias("updates"))
        )
        updated_df = (
            store.read()
            .dropna(subset="update_id")
            .withColumn("inserted", F.isnull("row_id"))
        )
        return lookup(updated_df, update_counts, ENTRY_KEY, nulls_equal=True).select(
            "update_id", "scraped_at", "updates", "inserted", *MATCH_COLUMNS
        )

    return LiveTable(
        start_batches(updates, folder, process_batch, interval), read_updated_entries
    )
