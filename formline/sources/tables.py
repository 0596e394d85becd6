"""Readers and writers for Parquet input tables and output datasets."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from formline.operators.frames import require_columns
from formline.schemas import TABLE_SCHEMAS
from formline.session import set_conf_if_unset

# Scraped text takes about 20 times its Parquet size in memory, so a task that sorts a split of
# Spark's default 128 MB would spill.
_SPLIT_BYTES = "16m"
# Concurrent output file writers per task. A task with more partitions to write falls back to sorting.
_OPEN_FILES = "8"


@dataclass(frozen=True)
class QuarantineSplit:
    """The written rows, split into accepted and quarantined DataFrames."""

    accepted: DataFrame
    quarantined: DataFrame


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, checking for and selecting the columns of its schema."""
    set_conf_if_unset(spark, "spark.sql.files.maxPartitionBytes", _SPLIT_BYTES)
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    columns = StructType.fromDDL(TABLE_SCHEMAS[name]).names
    require_columns(df, columns, name)
    return df.select(*columns)


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for a job that parses its text, which costs far more than the scan.

    A table with too few partitions to keep the cores busy is repartitioned by its ID column.
    Larger tables are returned unchanged.
    """
    df = read_table(spark, data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    if df.select().rdd.getNumPartitions() * 2 > parallelism:
        return df
    return df.repartition(parallelism, df.columns[0])


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table as a stream with its declared schema, picking up new part files as input."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    # The file source rejects a single-file path, but accepts a glob matching a file or directory.
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(
        f"{data_dir}/{name}.{{parquet}}"
    )


def write_dataset(
    df: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet dataset `<folder>/<name>` and read it back."""
    spark, path = df.sparkSession, f"{folder}/{name}"
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    # Leave the config set: resetting it would break a write that another thread has just planned.
    set_conf_if_unset(spark, "spark.sql.maxConcurrentOutputFileWriters", _OPEN_FILES)
    writer.parquet(path, partitionBy=list(partition_by) or None)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def write_with_quarantine(
    df: DataFrame, error_column: str, folder: str, name: str
) -> QuarantineSplit:
    """Write partitions `verdict=accepted` and `verdict=quarantined` to `<folder>/<name>` in one pass.

    A row is quarantined if its `error_column` is not null.
    """
    verdict = F.when(F.isnull(error_column), "accepted").otherwise("quarantined")
    written_df = write_dataset(
        df.withColumn("verdict", verdict), folder, name, ["verdict"]
    )
    is_accepted = F.col("verdict") == "accepted"
    return QuarantineSplit(
        written_df.filter(is_accepted).drop("verdict", error_column),
        written_df.filter(~is_accepted).drop("verdict"),
    )
