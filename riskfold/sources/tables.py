"""Landed source tables and published result tables, both as Parquet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from riskfold.schemas import SOURCES

LANDING_TIME = {"shop_users": "extracted_at", "carts": "extracted_at", "payments": "ingested_at"}

# Stored tables are written more often than they are read whole, and take a third less room than by default.
COMPRESSION = "zstd"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One landed table, read with its declared schema so nothing is inferred."""
    return spark.read.schema(SOURCES[name]).parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


class Sources:
    """Lazy accessors for the landed tables of one folder.

    With ``before``, a time, documents and payments that landed then or later are left out.
    """

    def __init__(self, spark: SparkSession, source_dir: str, before: str | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.before = before

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCES:
            table = read_source(self.spark, self.source_dir, name)
            if self.before is None or name not in LANDING_TIME:
                return table
            return table.where(F.col(LANDING_TIME[name]) < F.lit(self.before).cast("timestamp_ntz"))
        raise AttributeError(name)


def write_table(df: DataFrame, path: str, figures: Sequence[Column] = ()) -> dict:
    """Full refresh of the table at ``path``; returns its ``rows`` and the aggregates ``figures`` by name.

    Both are observed while the rows are written, so nothing is read back.
    """
    seen = Observation()
    df.observe(seen, F.count(F.lit(1)).alias("rows"), *figures).write.mode("overwrite").parquet(path, compression=COMPRESSION)
    return seen.get


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


class Versions:
    """Numbered versions of what is stored under ``root``.

    Versions live in ``<root>/v<n>``.  A finished one leaves its number in
    ``<root>/commits/<n>``, and the greatest number is the live version, so a
    stop during a write leaves the version before it in place.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def version(self) -> int:
        try:
            finished = self.spark.read.text(f"{self.root}/commits/*")
        except AnalysisException:
            return 0
        return max((int(r.value) for r in finished.collect()), default=0)

    def finish(self, version: int) -> None:
        """Make ``version``, which is written whole, the live one."""
        row = self.spark.createDataFrame([(str(version),)], "value string")
        row.coalesce(1).write.mode("overwrite").text(f"{self.root}/commits/{version}")


class VersionedTable(Versions):
    """A table that is replaced by writing a new version beside the old one.

    Writing a new version while reading the old one is safe, which a merge
    into the same table needs.
    """

    def current(self) -> DataFrame:
        v = self.version()
        if v == 0:
            raise FileNotFoundError(f"no version of {self.root} written yet")
        return self.spark.read.parquet(f"{self.root}/v{v}")

    def commit(self, df: DataFrame) -> int:
        v = self.version() + 1
        df.write.mode("overwrite").parquet(f"{self.root}/v{v}")
        self.finish(v)
        return v
