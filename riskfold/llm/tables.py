"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from riskfold.session import new_location

# Folders of the tables stored inside each open ``passing_tables``.
_passing: list[list[str]] = []


def stored(df: DataFrame, keep: bool = False) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and continue from the files.

    Later steps read what was written even if the executors that made it are lost.
    Inside ``passing_tables``, ``keep`` says that the table outlives it.
    """
    path = new_location(df.sparkSession, "tables")
    df.write.parquet(path)
    scopes = _passing[:-1] if keep else _passing
    if scopes:
        scopes[-1].append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that are stored inside, once what was made from them is stored itself."""
    _passing.append([])
    try:
        yield
    finally:
        for path in _passing.pop():
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
