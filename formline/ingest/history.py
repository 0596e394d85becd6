"""History table of match rows from all sources, partitioned by source and season."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formline.functions.games import is_played
from formline.functions.numbers import to_integer
from formline.operators.frames import coerce_numeric
from formline.schemas import MATCH_COLUMNS, MATCH_FIELDS, SCORE_COLUMNS
from formline.sources.tables import write_dataset


def load_source(matches: DataFrame, source: str, base_dir: str) -> None:
    """Overwrite only this source's partition of the history table, matching columns by name."""
    if not re.fullmatch(r"\w+", source, re.ASCII):
        raise ValueError(
            f"a source name holds only letters, digits and underscores: {source!r}"
        )
    input_columns = set(matches.columns)
    rows = matches.select(
        *[
            (F.col(name) if name in input_columns else F.lit(None))
            .cast("string")
            .alias(name)
            for name in MATCH_COLUMNS
        ]
    )
    rows = rows.withColumn("season_year", to_integer("season"))
    write_dataset(
        rows, base_dir, f"history/source={source}", partition_by=["season_year"]
    )


def read_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the history table. Filters on `season_year` or `source` use partition pruning."""
    schema = f"{MATCH_FIELDS}, source string, season_year int"
    return spark.read.schema(schema).parquet(f"{base_dir}/history")


def summarize_history(history: DataFrame) -> DataFrame:
    """Count rows, played rows and distinct teams per source and season."""
    return (
        coerce_numeric(history, SCORE_COLUMNS)
        .groupBy("source", F.col("season_year").alias("season"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(is_played()).alias("played_rows"),
            F.count_distinct("team").alias("teams"),
        )
    )
