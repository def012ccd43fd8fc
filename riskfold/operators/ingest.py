"""From landed documents to the raw customer and order-line tables.

Documents land again whenever they change, so each id is reduced to its
latest landing with one grouped aggregate.  The aggregate combines map-side,
which keeps a hot id (one account holds a tenth of all carts) from piling up
in one task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


RAW_CUSTOMER_COLUMNS = (
    "customer_id", "first_name", "last_name", "email", "phone", "birth_date", "age", "gender",
    "city", "state", "country", "postal_code", "full_address", "company_name", "job_title",
    "department", "university", "card_type", "card_last_4", "iban_country", "created_at",
    "updated_at",
)

RAW_ORDER_COLUMNS = (
    "order_id", "cart_id", "line_number", "customer_id", "product_id", "product_name",
    "product_category", "quantity", "price", "discount_percentage", "line_total", "region",
    "created_at",
)

# Low bits of order_id that hold the 1-based line position; the high bits hold the cart id.
LINE_BITS = 20

USER_FIELDS = (
    "firstName", "lastName", "email", "phone", "birthDate", "age", "gender", "university",
    "address", "company", "bank",
)


def _text_sql(e: str) -> str:
    return f"coalesce({e}, '')"


# Raw customer columns as SQL over a user document's fields.  NULL text and NULL
# structs become '', a NULL age 0; the card keeps its last four characters and
# the IBAN its first two.  Text is otherwise kept as landed.
_RAW_CUSTOMER_FIELDS = {
    "first_name": _text_sql("firstName"),
    "last_name": _text_sql("lastName"),
    "email": _text_sql("email"),
    "phone": _text_sql("phone"),
    "birth_date": _text_sql("birthDate"),
    "age": "coalesce(age, 0)",
    "gender": _text_sql("gender"),
    "city": _text_sql("address.city"),
    "state": _text_sql("address.state"),
    "country": _text_sql("address.country"),
    "postal_code": _text_sql("address.postalCode"),
    "full_address": _text_sql("address.address"),
    "company_name": _text_sql("company.name"),
    "job_title": _text_sql("company.title"),
    "department": _text_sql("company.department"),
    "university": _text_sql("university"),
    "card_type": _text_sql("bank.cardType"),
    "card_last_4": _text_sql("right(bank.cardNumber, 4)"),
    "iban_country": _text_sql("left(bank.iban, 2)"),
}


def _spark(df: DataFrame):
    return df.sparkSession


def _latest_users_sql() -> str:
    """Per user id, each field's value at the greatest landing time.

    Rows that tie on (id, landing time) are copies, so the fields all come
    from one document, and Catalyst prunes the fields a consumer never reads.
    """
    fields = ", ".join(f"max_by({c}, extracted_at) AS {c}" for c in USER_FIELDS)
    return (
        f"SELECT id, {fields}, min(extracted_at) AS created_at, max(extracted_at) AS updated_at "
        "FROM {users} WHERE id IS NOT NULL GROUP BY id"
    )


def latest_user_documents(shop_users: DataFrame) -> DataFrame:
    """One row per user id: its latest landed document plus first and last landing time."""
    latest = _spark(shop_users).sql(_latest_users_sql(), users=shop_users)
    return latest.select("id", F.struct(*USER_FIELDS).alias("doc"), "created_at", "updated_at")


def load_raw_customers(shop_users: DataFrame) -> DataFrame:
    """The raw customer table: one row per user id, from its latest landing."""
    cols = ", ".join(f"{e} AS {n}" for n, e in _RAW_CUSTOMER_FIELDS.items())
    return _spark(shop_users).sql(
        f"SELECT id AS customer_id, {cols}, created_at, updated_at FROM ({_latest_users_sql()})", users=shop_users
    )


def latest_carts(carts: DataFrame) -> DataFrame:
    """One row per cart id from its latest landing: buyer, products and landing time.

    As for users, rows tied on (id, landing time) are copies, so per-field
    ``max_by`` values come from one landing.
    """
    return _spark(carts).sql(
        "SELECT id AS cart_id, max_by(userId, extracted_at) AS user_id, max_by(products, extracted_at) AS products, "
        "max(extracted_at) AS created_at FROM {carts} WHERE id IS NOT NULL GROUP BY id",
        carts=carts,
    )


def line_total_sql(price: str, quantity: str, discount_pct: str) -> str:
    """price x quantity x (1 - discount/100) in exact decimals, rounded half up to cents."""
    return f"CAST(round({price} * {quantity} * (100 - {discount_pct}) / 100, 2) AS DECIMAL(10,2))"


def explode_cart_lines(carts: DataFrame, *carry: str) -> DataFrame:
    """One row per product of each cart, by list position, with defaults for missing values.

    Expects ``cart_id``, ``user_id``, ``products`` and ``created_at`` plus the
    ``carry`` columns.  Empty and NULL product lists give no lines.
    """
    extra = "".join(f", {c}" for c in carry)
    price = "coalesce(p.price, CAST(0 AS DECIMAL(10,2)))"
    quantity = "coalesce(p.quantity, 1)"
    discount = "coalesce(p.discountPercentage, CAST(0 AS DECIMAL(5,2)))"
    return _spark(carts).sql(
        f"""SELECT shiftleft(cart_id, {LINE_BITS}) + pos + 1 AS order_id, cart_id, CAST(pos + 1 AS INT) AS line_number,
          user_id AS customer_id, p.id AS product_id, coalesce(p.title, '') AS product_name,
          coalesce(p.category, '') AS product_category, {quantity} AS quantity, {price} AS price,
          {discount} AS discount_percentage, {line_total_sql(price, quantity, discount)} AS line_total{extra}, created_at
        FROM {{carts}} LATERAL VIEW posexplode(products) AS pos, p""",
        carts=carts,
    )


def customer_regions(raw_customers: DataFrame, country_regions: DataFrame) -> DataFrame:
    """Sales region of every raw customer: an exact, case-sensitive country match, else OTHER.

    The lookup is a fixed list of countries; the planner broadcasts it from its file size.
    """
    return _spark(raw_customers).sql(
        "SELECT c.customer_id, coalesce(r.region, 'OTHER') AS region FROM {customers} c "
        "LEFT JOIN {regions} r ON r.country = c.country",
        customers=raw_customers,
        regions=country_regions,
    )


def load_raw_orders(carts: DataFrame, raw_customers: DataFrame, country_regions: DataFrame) -> DataFrame:
    """The raw order-line table: latest landing of each cart, buyer known, region attached.

    Buyers are looked up with the ids of carts alone.  The product lists, which are
    most of the data, move once, by cart, and so a hot buyer's never meet in one task.
    """
    latest = latest_carts(carts)
    buyers = _spark(carts).sql(
        "SELECT k.cart_id, g.region FROM {kept} k JOIN {regions} g ON g.customer_id = k.user_id",
        kept=latest.select("cart_id", "user_id"),
        regions=customer_regions(raw_customers, country_regions),
    )
    return explode_cart_lines(latest.join(buyers, "cart_id"), "region").select(*RAW_ORDER_COLUMNS)


def ingest_summary(shop_users: DataFrame, carts: DataFrame, raw_customers: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """One row of what an ingest read and saved; fails when either document feed is empty.

    Lines before the buyer filter are counted as the product-list sizes of the
    kept carts, so nothing is exploded twice and no list is moved.
    """
    if shop_users.isEmpty():
        raise ValueError("no user documents landed; the ingest stops")
    if carts.isEmpty():
        raise ValueError("no cart documents landed; the ingest stops")
    latest = carts.where("id IS NOT NULL").groupBy("id").agg(F.max_by(F.size("products"), "extracted_at").alias("lines"))
    kept = latest.agg(
        F.count("*").alias("carts_kept"),
        F.coalesce(F.sum(F.coalesce("lines", F.lit(0)).cast("long")), F.lit(0)).alias("lines_before_orphans"),
    )
    users = shop_users.agg(F.count("*").alias("user_documents"))
    cart_docs = carts.agg(F.count("*").alias("cart_documents"))
    customers = raw_customers.agg(F.count("*").alias("customers"))
    saved = raw_orders.agg(F.count("*").alias("lines_saved"))
    row = users.crossJoin(cart_docs).crossJoin(customers).crossJoin(kept).crossJoin(saved)
    return row.select(
        "user_documents",
        "cart_documents",
        "customers",
        "carts_kept",
        F.col("lines_before_orphans").cast("long").alias("lines_before_orphans"),
        "lines_saved",
        (F.col("lines_before_orphans") - F.col("lines_saved")).cast("long").alias("orphan_lines"),
    )


def captured_transactions(payments: DataFrame) -> DataFrame:
    """The transaction history the detectors read: captured payments, each payment id once.

    Copies of a payment id are identical, so one per id is kept by a grouped
    aggregate with one ``first`` per column: it combines map-side, and the
    columns a detector does not read are pruned from the scan.
    """
    cols = ("customer_id", "cart_id", "ts", "amount", "lat", "lon")
    captured = payments.where(
        (F.lower(F.trim(F.col("status"))) == "captured")
        & F.col("customer_id").isNotNull()
        & F.col("ts").isNotNull()
    )
    return captured.groupBy("payment_id").agg(*[F.first(c).alias(c) for c in cols])


def merge_customers(existing: DataFrame, documents: DataFrame) -> DataFrame:
    """The raw customer table after a new landing of user documents.

    Ids in the landing take its latest document unless the table already
    holds a newer one; ``created_at`` is the earliest landing on either side
    and ``updated_at`` the latest.  Ids outside the landing keep their rows,
    and merging the same landing again changes nothing.
    """
    incoming = load_raw_customers(documents)
    values = [c for c in RAW_CUSTOMER_COLUMNS if c not in ("customer_id", "created_at", "updated_at")]
    old = existing.select("customer_id", F.struct(*values).alias("old_v"), F.col("created_at").alias("old_c"), F.col("updated_at").alias("old_u"))
    new = incoming.select("customer_id", F.struct(*values).alias("new_v"), F.col("created_at").alias("new_c"), F.col("updated_at").alias("new_u"))
    j = old.join(new, "customer_id", "full_outer")
    take_new = F.col("new_u").isNotNull() & (F.col("old_u").isNull() | (F.col("new_u") >= F.col("old_u")))
    v = F.when(take_new, F.col("new_v")).otherwise(F.col("old_v"))
    return j.select(
        "customer_id",
        *[v[c].alias(c) for c in values],
        F.least("old_c", "new_c").alias("created_at"),
        F.greatest("old_u", "new_u").alias("updated_at"),
    )


def customer_history(shop_users: DataFrame) -> DataFrame:
    """Every version of each customer's profile with its period of validity.

    A landing starts a version when it differs from the one before it in any
    profile column; the last version is open-ended.
    """
    landed = ", ".join(f"{e} AS {n}" for n, e in _RAW_CUSTOMER_FIELDS.items())
    names = ", ".join(_RAW_CUSTOMER_FIELDS)
    return _spark(shop_users).sql(
        f"""WITH landed AS (
          SELECT DISTINCT id AS customer_id, extracted_at AS valid_from, {landed} FROM {{users}} WHERE id IS NOT NULL),
        compared AS (
          SELECT *, struct({names}) <=> lag(struct({names})) OVER (PARTITION BY customer_id ORDER BY valid_from) AS same
          FROM landed)
        SELECT customer_id, CAST(row_number() OVER w AS INT) AS version, valid_from, lead(valid_from) OVER w AS valid_to, {names}
        FROM compared WHERE NOT same WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from)""",
        users=shop_users,
    )
