"""Intermediate tables and files in the cluster's shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from loopline.session import checkpoint_dir

# Folders made by ``written`` in this process, by the table that reads them.
_made: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
# Folders made by ``written`` since the innermost ``written_alone`` began.
_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)


def work_folder(spark: SparkSession, name: str) -> str:
    """A new folder name below the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later steps then neither recompute it nor depend on the executors that did.
    """
    folder = work_folder(df.sparkSession, name)
    passing = _passing.get()
    if passing is not None:
        passing.append(folder)
    df.write.parquet(folder)
    table = df.sparkSession.read.schema(df.schema).parquet(folder)
    _made[table] = folder
    return table


def written_alone(spark: SparkSession, make: Callable[[], DataFrame], name: str) -> DataFrame:
    """Write the table that ``make`` returns, then delete every table that ``written`` made on the way to it."""
    folders: list[str] = []
    token = _passing.set(folders)
    try:
        table = written(make(), name)
    finally:
        _passing.reset(token)
        kept = folders.pop() if folders else None
        for folder in folders:
            _delete(spark, folder)
    outer = _passing.get()
    if outer is not None:
        outer.append(kept)
    return table


def discard(table: DataFrame) -> None:
    """Delete the files behind a table that ``written`` returned, once nothing reads it any more.

    Any other table is left alone.
    """
    folder = _made.pop(table, None)
    if folder:
        _delete(table.sparkSession, folder)


def _delete(spark: SparkSession, folder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
