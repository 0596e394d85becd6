"""Readers for the corpus tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: `doc_id`, `text`, `source` and any additional columns."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw web pages table: `page_id`, `url` and `html`."""
    return spark.read.parquet(f"{data_dir}/pages.parquet")


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read one column of the labels table, returned as `doc_id` and `label`."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return labels.select("doc_id", F.col(label_col).alias("label"))


def in_fold(fold: int, num_folds: int) -> Column:
    """Return a predicate for the rows in `fold`, assigned by the CRC-32 of `doc_id` as a string."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == fold
