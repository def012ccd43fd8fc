"""Explicit schemas of the landed sources; documents are never read by inference."""

from pyspark.sql import types as T

_S = T.StringType()

ADDRESS = T.StructType(
    [T.StructField(n, _S) for n in ("address", "city", "state", "postalCode", "country")]
)
COMPANY = T.StructType([T.StructField(n, _S) for n in ("name", "title", "department")])
BANK = T.StructType([T.StructField(n, _S) for n in ("cardType", "cardNumber", "iban")])

USER_DOCUMENT = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("firstName", _S),
        T.StructField("lastName", _S),
        T.StructField("email", _S),
        T.StructField("phone", _S),
        T.StructField("birthDate", _S),
        T.StructField("age", T.IntegerType()),
        T.StructField("gender", _S),
        T.StructField("university", _S),
        T.StructField("address", ADDRESS),
        T.StructField("company", COMPANY),
        T.StructField("bank", BANK),
    ]
)

PRODUCT = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("title", _S),
        T.StructField("category", _S),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("price", T.DecimalType(10, 2)),
        T.StructField("discountPercentage", T.DecimalType(5, 2)),
    ]
)

CART_DOCUMENT = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("userId", T.LongType()),
        T.StructField("products", T.ArrayType(PRODUCT)),
    ]
)

_LANDED = T.StructField("extracted_at", T.TimestampNTZType())

SHOP_USERS = T.StructType(USER_DOCUMENT.fields + [_LANDED])
CARTS = T.StructType(CART_DOCUMENT.fields + [_LANDED])

PAYMENTS = T.StructType(
    [
        T.StructField("payment_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("cart_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("amount", T.DecimalType(20, 2)),
        T.StructField("status", _S),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

CHARGEBACKS = T.StructType(
    [
        T.StructField("chargeback_id", T.LongType()),
        T.StructField("payment_id", T.LongType()),
        T.StructField("reported_at", T.TimestampNTZType()),
        T.StructField("reason_code", _S),
        T.StructField("amount", T.DecimalType(20, 2)),
    ]
)

TASK_RUNS = T.StructType(
    [
        T.StructField("task_run_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("dag_id", _S),
        T.StructField("task_id", _S),
        T.StructField("try_number", T.IntegerType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("execution_time_minutes", T.DoubleType()),
        T.StructField("records_processed", T.LongType()),
        T.StructField("state", _S),
    ]
)

COUNTRY_REGIONS = T.StructType([T.StructField("country", _S), T.StructField("region", _S)])

SOURCES = {
    "shop_users": SHOP_USERS,
    "carts": CARTS,
    "payments": PAYMENTS,
    "chargebacks": CHARGEBACKS,
    "task_runs": TASK_RUNS,
    "country_regions": COUNTRY_REGIONS,
}
