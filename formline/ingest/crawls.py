"""Incremental ingestion of schedule rows from successive crawls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formline.functions.dates import to_calendar_date
from formline.functions.games import is_played
from formline.functions.urls import schedule_season, team_from_url
from formline.ingest.links import FETCH_ORDER
from formline.ingest.schedules import extract_table, schedule_rows
from formline.operators.frames import coerce_numeric, union_tables
from formline.operators.keyed import dedup_keep_last, lookup
from formline.schemas import CELL_COLUMNS, SCORE_COLUMNS
from formline.session import run_concurrently
from formline.sources.keyed_table import KeyedTable
from formline.sources.workspace import materialize, short_lived_tables

_FETCH_SCHEMA = "page_id bigint, url string, fetched_at timestamp_ntz"


def parse_schedule_fetches(pages: DataFrame) -> DataFrame:
    """Apply `extract_table` to the fetches of team schedule URLs."""
    return extract_table(pages.filter(schedule_season("url").isNotNull()))


class ScheduleStore:
    """Stores the table from the latest successful fetch of each schedule URL.

    A URL's rows are stored as one record, so they are replaced together. Failed fetches go to
    `quarantine` and never overwrite valid data. Batches can be replayed or arrive out of order.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self._spark = spark
        self._tables = KeyedTable(
            spark,
            f"{base_dir}/schedules",
            f"{_FETCH_SCHEMA}, header array<string>, rows array<array<string>>",
            ["url"],
            bucket_by="url",
        )
        self._accepted = KeyedTable(
            spark, f"{base_dir}/accepted", _FETCH_SCHEMA, ["page_id"]
        )
        self.quarantine = KeyedTable(
            spark,
            f"{base_dir}/quarantine",
            f"{_FETCH_SCHEMA}, failure string",
            ["page_id"],
        )

    def has(self, batch_id: str) -> bool:
        """Return whether the batch has been committed to all three tables."""
        return all(
            table.has(batch_id)
            for table in (self._tables, self._accepted, self.quarantine)
        )

    def add(self, parsed: DataFrame, batch_id: str) -> None:
        """Upsert one materialized batch of `parse_schedule_fetches` output."""
        valid = parsed.filter(F.isnull("failure")).select(
            "url", *FETCH_ORDER, "header", "rows"
        )
        run_concurrently(
            self._spark,
            [
                lambda: self._tables.upsert(self._winners(valid), batch_id),
                lambda: self._accepted.upsert(valid, batch_id),
                lambda: self.quarantine.upsert(
                    parsed.dropna(subset="failure"), batch_id
                ),
            ],
        )

    def rows(self) -> DataFrame:
        """Return all stored schedule rows, with team and season parsed from the URL."""
        return schedule_rows(self._tables.read(), ["url", "page_id"]).select(
            "url",
            "row_idx",
            "page_id",
            *CELL_COLUMNS,
            team_from_url("url").alias("team"),
            schedule_season("url").alias("season"),
        )

    def ledger(self) -> DataFrame:
        """Return each URL's fetch and failure counts, and its stored page's id and row counts."""
        fetches = union_tables([self._accepted.read(), self.quarantine.read()])
        fetch_counts = fetches.groupBy("url").agg(
            F.count("*").alias("fetches"), F.count("failure").alias("failed_fetches")
        )
        row_counts = (
            coerce_numeric(self.rows(), SCORE_COLUMNS)
            .groupBy("url", "page_id")
            .agg(
                F.count("*").alias("stored_rows"),
                F.count_if(is_played()).alias("played_rows"),
            )
        )
        return lookup(fetch_counts, row_counts, ["url"]).fillna(
            0, ["stored_rows", "played_rows"]
        )

    def _winners(self, valid: DataFrame) -> DataFrame:
        """Return the fetches that are the latest for their URL, without reading stored cells."""
        fetch_keys = ["url", *FETCH_ORDER]
        candidates = (
            self._tables.rows_for(valid)
            .select(*fetch_keys)
            .union(valid.select(*fetch_keys))
        )
        latest = dedup_keep_last(candidates, ["url"], FETCH_ORDER)
        return lookup(valid, latest, fetch_keys, "semi").dropDuplicates(["url"])


def ingest_new_pages(pages: DataFrame, base_dir: str) -> ScheduleStore:
    """Incrementally update the store in `base_dir`, with one batch per fetch date.

    A date that was already ingested is skipped unless it has new fetches.
    """
    store = ScheduleStore(pages.sparkSession, base_dir)
    day = to_calendar_date("fetched_at")
    for crawl in sorted(
        pages.groupBy(day.alias("day")).agg(F.count("*").alias("size")).collect()
    ):
        batch_id = f"{crawl.size} fetches of {crawl.day}"
        if not store.has(batch_id):
            with short_lived_tables(pages.sparkSession):
                batch = pages.filter(day == crawl.day)
                store.add(materialize(parse_schedule_fetches(batch)), batch_id)
    return store
