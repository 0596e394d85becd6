"""Intermediate results, written to shared storage so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_table_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scoped_table_paths: ContextVar[list[str] | None] = ContextVar(
    "short_lived_tables", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be reachable from every executor.

    It may be unset only in local mode. In that case a temporary directory is created, and deleted
    when the application exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = Path(tempfile.mkdtemp(prefix="formline-")).as_uri()
        _delete_on_exit(spark, checkpoint_dir)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def unique_name(prefix: str) -> str:
    """Return a unique file or directory name with the given prefix."""
    return f"{prefix}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory, under this application's ID."""
    app_id = spark.sparkContext.applicationId
    return f"{get_checkpoint_dir(spark).rstrip('/')}/formline/{app_id}/{unique_name(prefix)}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to truncate its lineage. Best for narrow state that a loop reads in full."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize(
    df: DataFrame, reader: SparkSession | None = None, partition_by: str | None = None
) -> DataFrame:
    """Write `df` to a temporary Parquet table that lasts until the application exits, and read it back.

    Unlike with `checkpoint`, later reads benefit from column pruning, and Spark knows the table's
    actual size when deciding whether to broadcast it. A DataFrame returned by this function is not
    written again unless `reader` or `partition_by` is given.

    Args:
        df: The DataFrame to materialize.
        reader: The session used to read the result back. Defaults to the session of `df`.
        partition_by: A partition column, for tables that will be read one partition at a time.
    """
    if df in _table_paths and not (reader or partition_by):
        return df
    reader = reader or df.sparkSession
    path = new_scratch_path(reader, "table")
    df.write.parquet(path, partitionBy=partition_by)
    _schedule_delete(reader, path)
    table = reader.read.schema(df.schema).parquet(path)
    _table_paths[table] = path
    return table


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build` and drop the intermediate tables that it created."""
    with short_lived_tables(spark):
        table = materialize(build())
        scoped_paths = _scoped_table_paths.get()
        path = _table_paths[table]
        if path not in scoped_paths:
            return table
        scoped_paths.remove(path)
    _schedule_delete(spark, path)
    return table


def drop_materialized(table: DataFrame) -> None:
    """Drop a table returned by `materialize`. It must not be read afterwards."""
    _delete_path(table.sparkSession, _table_paths.pop(table))


@contextmanager
def short_lived_tables(spark: SparkSession) -> Iterator[None]:
    """Drop the tables materialized inside the block when it exits, as streaming jobs require."""
    scoped_paths: list[str] = []
    token = _scoped_table_paths.set(scoped_paths)
    try:
        yield
    finally:
        _scoped_table_paths.reset(token)
        for path in scoped_paths:
            _delete_path(spark, path)


def _delete_path(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def _schedule_delete(spark: SparkSession, path: str) -> None:
    """Delete `path` when the enclosing `short_lived_tables` block ends, or else on application exit."""
    if (scoped_paths := _scoped_table_paths.get()) is not None:
        scoped_paths.append(path)
    else:
        _delete_on_exit(spark, path)


def _delete_on_exit(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.deleteOnExit(hadoop_path)
