"""JSON envelopes written from the landed tables read back to the same documents."""

import pytest
from pyspark.sql import functions as F

from riskfold.schemas import CART_DOCUMENT, USER_DOCUMENT
from riskfold.session import new_location
from riskfold.sources import documents
from riskfold.sources.tables import read_source


def test_user_envelope_round_trip(spark, data_root):
    users = read_source(spark, f"{data_root}/sf0.001", "shop_users").select(*USER_DOCUMENT.fieldNames())
    loc = new_location(spark, "test-docs")
    users.agg(F.to_json(F.struct(F.collect_list(F.struct(*users.columns)).alias("users"))).alias("v")).write.text(f"{loc}/users")
    back = documents.read_user_envelopes(spark, f"{loc}/users")
    assert back.exceptAll(users).isEmpty() and users.exceptAll(back).isEmpty()


def test_user_envelope_without_key_gives_no_rows(spark):
    loc = new_location(spark, "test-docs")
    spark.createDataFrame([('{"total": 0}',)], "v string").write.text(f"{loc}/users")
    assert documents.read_user_envelopes(spark, f"{loc}/users").count() == 0


def test_cart_envelope_round_trip_and_missing_key(spark, data_root):
    carts = read_source(spark, f"{data_root}/sf0.001", "carts").select(*CART_DOCUMENT.fieldNames())
    loc = new_location(spark, "test-docs")
    carts.agg(F.to_json(F.struct(F.collect_list(F.struct(*carts.columns)).alias("carts"))).alias("v")).write.text(f"{loc}/carts")
    back = documents.read_cart_envelopes(spark, f"{loc}/carts")
    assert back.count() == carts.count()
    spark.createDataFrame([('{"users": []}',)], "v string").write.text(f"{loc}/broken")
    with pytest.raises(Exception):
        documents.read_cart_envelopes(spark, f"{loc}/broken").collect()


def test_json_lines_round_trip(spark, data_root):
    from pyspark.sql import functions as F

    from riskfold.schemas import SHOP_USERS

    users = read_source(spark, f"{data_root}/sf0.001", "shop_users")
    loc = new_location(spark, "test-docs")
    users.select(F.to_json(F.struct(*users.columns)).alias("v")).write.text(f"{loc}/lines")
    back = documents.read_json_lines(spark, f"{loc}/lines", SHOP_USERS)
    assert back.exceptAll(users).isEmpty() and users.exceptAll(back).isEmpty()
    stamped = documents.with_landing_time(back.drop("extracted_at"), F.lit(None).cast("timestamp_ntz"))
    assert stamped.where(F.col("extracted_at").isNull()).count() == users.count()
