"""Helpers for building small test corpora from synthetic words."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame, SparkSession

from formline.sql_definitions import load_sql_definition

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "digest keep_id kept rows size key label fold shard start group weight cluster position "
    "content document row score _salt"
).split()

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu ña ço".split()


def words(seed: int, count: int) -> list[str]:
    """Generate seeded random words. Short words recur across texts."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def random_text(seed: int, count: int = 120) -> str:
    """Generate a text of `count` random words."""
    return " ".join(words(seed, count))


LONG_TEXT = random_text(-1, 250_000)
EDGE_CASE_ROWS = (
    (1, None, "a"),
    (2, "", None),
    (3, " \t\n", "a"),
    (4, random_text(4), "b"),
    (4, random_text(4), "b"),
    (None, random_text(4), None),
    (None, None, None),
    (5, random_text(5), "a"),
    (5, random_text(6), "a"),
    (6, "Ünï 😀\x00 字", "é"),
    (-(2**63), "one", "b"),
    (2**63 - 1, LONG_TEXT, "b"),
)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs from 0 and a single source."""
    return table(spark, [(doc_id, text, "a") for doc_id, text in enumerate(texts)])


def table(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame of (doc_id, text, source) rows, with extra columns to expose name collisions."""
    extra_columns = [f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES]
    return (
        spark.createDataFrame(list(rows), DOCUMENT_SCHEMA)
        .coalesce(3)
        .selectExpr("*", *extra_columns)
    )


def create_labels_df(
    spark: SparkSession, pairs: Iterable[tuple[int | None, int | None]]
) -> DataFrame:
    """Create a DataFrame from (doc_id, label) pairs."""
    return spark.createDataFrame(list(pairs), "doc_id long, label int").coalesce(2)


def plain_words(text: str | None) -> list[bytes]:
    """Split text on ASCII whitespace into UTF-8 words, lowercasing only A-Z."""
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def row_counts(df: DataFrame, *columns: str) -> Counter:
    """Count occurrences of each distinct row over the given columns (all columns by default)."""
    return Counter(map(tuple, df.select(*columns or df.columns).collect()))


def sql_row_counts(name: str, data_dir: str, view: str = "documents") -> Counter:
    """Run a query's SQL definition in DuckDB against `view` and count occurrences of each row."""
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/{view}.parquet").create_view(view)
        return Counter(conn.sql(load_sql_definition(name)).fetchall())
