"""Landed API payloads: JSON envelopes ``{"users": [...]}`` and ``{"carts": [...]}``, or JSON Lines.

Envelopes are parsed with an explicit schema and unwrapped with ``inline``,
so each document becomes one row.  One envelope is one multi-line JSON
value and cannot be split, so large landings should arrive as many files
or as JSON Lines, which Spark splits freely.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskfold.schemas import CART_DOCUMENT, CARTS, SHOP_USERS, USER_DOCUMENT
from riskfold.session import new_location
from riskfold.sources.tables import Sources


def _envelope(key: str, doc: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(key, T.ArrayType(doc))])


def read_user_envelopes(spark: SparkSession, path: str, document: T.StructType = USER_DOCUMENT) -> DataFrame:
    """User documents from envelope files; an envelope without ``users`` gives no rows, malformed JSON is an error."""
    raw = spark.read.schema(_envelope("users", document)).json(path, multiLine=True, mode="FAILFAST")
    return raw.select(F.inline(F.coalesce("users", F.array().cast(T.ArrayType(document)))))


def read_cart_envelopes(spark: SparkSession, path: str, document: T.StructType = CART_DOCUMENT) -> DataFrame:
    """Cart documents from envelope files; an envelope without ``carts`` and malformed JSON are errors."""
    raw = spark.read.schema(_envelope("carts", document)).json(path, multiLine=True, mode="FAILFAST")
    checked = raw.select(
        F.when(F.col("carts").isNull(), F.raise_error(F.lit("cart envelope without a carts list"))).otherwise(F.col("carts")).alias("carts")
    )
    return checked.select(F.inline("carts"))


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """One document per line, split across tasks."""
    return spark.read.schema(schema).json(path)


def with_landing_time(docs: DataFrame, extracted_at: F.Column) -> DataFrame:
    """Stamps documents with the time they were landed, as the landed tables carry it."""
    return docs.withColumn("extracted_at", extracted_at)


class PayloadSources(Sources):
    """Landed tables whose user and cart documents arrive as JSON envelopes; the others are Parquet tables.

    Each document carries its landing time as ``extracted_at``.  Envelopes are
    parsed once and continue as Parquet, since several steps read them.
    """

    def __init__(self, spark: SparkSession, source_dir: str, users: str, carts: str):
        super().__init__(spark, source_dir)
        self.user_payloads, self.cart_payloads = users, carts

    def _parsed(self, docs: DataFrame) -> DataFrame:
        path = new_location(self.spark, "parsed")
        docs.write.parquet(path)
        return self.spark.read.schema(docs.schema).parquet(path)

    @cached_property
    def shop_users(self) -> DataFrame:
        return self._parsed(read_user_envelopes(self.spark, self.user_payloads, SHOP_USERS))

    @cached_property
    def carts(self) -> DataFrame:
        return self._parsed(read_cart_envelopes(self.spark, self.cart_payloads, CARTS))
