"""Intermediate tables on shared storage.

A stage whose result is read more than once is written as Parquet under the
session's checkpoint folder and read back. The files outlive any executor, so
later stages recompute nothing when a machine is lost. The shuffle files behind a
stored table are removed with the write that needed them.
"""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from quarry.session import new_work_dir, shuffles_removed

_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to a fresh shared folder and read back."""
    path = new_work_dir(df.sparkSession, purpose)
    made = _made.get()
    if made is not None:
        made.append(path)
    with shuffles_removed(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _remove(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def settled(spark: SparkSession, compute: Callable[[], DataFrame], purpose: str) -> DataFrame:
    """The result of ``compute`` stored, without the tables that it stored on its way.

    For results that are much smaller than the work behind them. ``compute`` must not
    return or keep a DataFrame that is read from those tables later on.
    """
    outer, made = _made.get(), []
    _made.set(made)
    try:
        result = compute()
        _made.set(outer)
        return stored(result, purpose)
    finally:
        _made.set(outer)
        for path in made:
            _remove(spark, path)
