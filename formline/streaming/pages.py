"""Streaming ingestion of fetched pages into a live match table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from formline.ingest.crawls import ScheduleStore, parse_schedule_fetches
from formline.streaming.runner import LiveTable, start_batches


def stream_ingest_pages(
    pages: DataFrame, folder: str, interval: str | None = None
) -> LiveTable:
    """Keep the rows from each schedule URL's latest successful fetch, and quarantine failed fetches."""
    store = ScheduleStore(pages.sparkSession, folder)
    # A micro-batch may be a single file, and parsing a page costs far more than shuffling it.
    repartitioned_df = pages.repartition(
        pages.sparkSession.sparkContext.defaultParallelism, "page_id"
    )
    query = start_batches(
        parse_schedule_fetches(repartitioned_df), folder, store.add, interval
    )
    return LiveTable(query, store.rows)
