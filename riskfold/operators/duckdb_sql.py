"""Independent DuckDB SQL for the jobs whose result SQL can state exactly.

Each constant names what it computes and reads the landed tables as views
under their own names.  Tests run these in DuckDB and compare them with the
Spark jobs.  DuckDB turns decimal division into floating point, so money is
worked in integer cents here and turned back into decimals at the end.
"""

from __future__ import annotations

from riskfold.operators.quality import ADVICE


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


# Half-up rounding of an integer ratio num / den (den > 0), away from zero on ties.
def _round_div(num: str, den: str) -> str:
    return f"(sign({num}) * ((abs({num}) * 2 + {den}) // (2 * {den})))"


def _cents_to_decimal(cents: str, width: int) -> str:
    return f"CAST(CAST({cents} AS DECIMAL(38,0)) * 0.01 AS DECIMAL({width},2))"


# Title case: every run of letters or digits gets an upper-case first character and lower-case rest.
def _title(s: str) -> str:
    return (
        f"array_to_string(list_transform(regexp_extract_all({s}, '[\\p{{L}}\\p{{N}}]+|[^\\p{{L}}\\p{{N}}]+'), "
        f"lambda x: CASE WHEN regexp_matches(x, '^[\\p{{L}}\\p{{N}}]') THEN upper(x[1]) || lower(x[2:]) ELSE x END), '')"
    )


def _line_total_cents(price: str, qty: str, disc: str) -> str:
    num = f"(CAST(round({price} * 100) AS HUGEINT) * {qty} * (10000 - CAST(round({disc} * 100) AS HUGEINT)))"
    return _round_div(num, "10000")


LATEST_USERS = """latest_users AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY extracted_at DESC) AS rn,
           min(extracted_at) OVER (PARTITION BY id) AS first_landed,
           max(extracted_at) OVER (PARTITION BY id) AS last_landed
    FROM shop_users WHERE id IS NOT NULL) WHERE rn = 1)"""

RAW_CUSTOMERS_CTE = """raw_customers AS (
  SELECT id AS customer_id,
    coalesce(firstName, '') AS first_name, coalesce(lastName, '') AS last_name,
    coalesce(email, '') AS email, coalesce(phone, '') AS phone,
    coalesce(birthDate, '') AS birth_date, coalesce(age, 0) AS age, coalesce(gender, '') AS gender,
    coalesce(address['city'], '') AS city, coalesce(address['state'], '') AS state,
    coalesce(address['country'], '') AS country, coalesce(address['postalCode'], '') AS postal_code,
    coalesce(address['address'], '') AS full_address, coalesce(company['name'], '') AS company_name,
    coalesce(company['title'], '') AS job_title, coalesce(company['department'], '') AS department,
    coalesce(university, '') AS university, coalesce(bank['cardType'], '') AS card_type,
    coalesce(right(bank['cardNumber'], 4), '') AS card_last_4, coalesce(left(bank['iban'], 2), '') AS iban_country,
    first_landed AS created_at, last_landed AS updated_at
  FROM latest_users)"""

LATEST_CARTS = """latest_carts AS (
  SELECT id AS cart_id, userId AS user_id, products, extracted_at AS created_at FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY extracted_at DESC) AS rn
    FROM carts WHERE id IS NOT NULL) WHERE rn = 1)"""

CART_LINES = f"""cart_lines AS (
  SELECT cart_id, user_id, created_at, pos, p['id'] AS product_id,
    coalesce(p['title'], '') AS product_name, coalesce(p['category'], '') AS product_category,
    coalesce(p['quantity'], 1) AS quantity, coalesce(p['price'], 0) AS price,
    coalesce(p['discountPercentage'], 0) AS discount_percentage
  FROM (SELECT cart_id, user_id, created_at, unnest(products) AS p, generate_subscripts(products, 1) AS pos
        FROM latest_carts))"""

RAW_ORDERS_CTE = f"""raw_orders AS (
  SELECT (l.cart_id << 20) + l.pos AS order_id, l.cart_id, CAST(l.pos AS INTEGER) AS line_number,
    l.user_id AS customer_id, l.product_id, l.product_name, l.product_category, l.quantity,
    CAST(l.price AS DECIMAL(10,2)) AS price, CAST(l.discount_percentage AS DECIMAL(5,2)) AS discount_percentage,
    {_cents_to_decimal(_line_total_cents("l.price", "l.quantity", "l.discount_percentage"), 10)} AS line_total,
    coalesce(r.region, 'OTHER') AS region, l.created_at
  FROM cart_lines l JOIN raw_customers c ON c.customer_id = l.user_id
  LEFT JOIN country_regions r ON r.country = c.country)"""

PROFILES_CTE = f"""profiles AS (
  SELECT customer_id,
    {_title("trim(first_name, ' ')")} || ' ' || {_title("trim(last_name, ' ')")} AS full_name,
    {_title("trim(first_name, ' ')")} AS first_name, {_title("trim(last_name, ' ')")} AS last_name,
    lower(trim(email, ' ')) AS email, regexp_replace(phone, '[^0-9+]', '', 'g') AS phone,
    CASE WHEN regexp_full_match(birth_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND substr(birth_date, 1, 4) <> '0000'
         THEN try_cast(birth_date AS DATE) END AS birth_date,
    age, lower(trim(gender, ' ')) AS gender, {_title("trim(city, ' ')")} AS city, {_title("trim(state, ' ')")} AS state,
    upper(trim(country, ' ')) AS country, trim(postal_code, ' ') AS postal_code, trim(full_address, ' ') AS full_address,
    trim(company_name, ' ') AS company_name, trim(job_title, ' ') AS job_title, trim(department, ' ') AS department,
    trim(university, ' ') AS university, lower(trim(card_type, ' ')) AS card_type, card_last_4,
    upper(iban_country) AS iban_country, created_at, updated_at
  FROM raw_customers WHERE customer_id IS NOT NULL AND contains(email, '@'))"""

STG_ORDERS_CTE = f"""stg_orders AS (
  SELECT order_id, cart_id, line_number, customer_id, product_id, trim(product_name, ' ') AS product_name,
    lower(trim(product_category, ' ')) AS product_category, quantity, price, discount_percentage, line_total,
    {_cents_to_decimal(_line_total_cents("price", "quantity", "discount_percentage"), 10)} AS calculated_line_total,
    created_at
  FROM raw_orders WHERE customer_id IS NOT NULL AND quantity > 0 AND price > 0)"""

METRICS_CTE = f"""order_agg AS (
  SELECT customer_id, count(DISTINCT cart_id) AS total_orders,
    sum(CAST(round(line_total * 100) AS HUGEINT)) AS spent_cents, count(*) AS line_count,
    count(DISTINCT product_id) AS total_products, CAST(sum(quantity) AS BIGINT) AS total_quantity,
    count(DISTINCT product_category) AS unique_categories
  FROM stg_orders GROUP BY customer_id),
metrics AS (
  SELECT p.customer_id, p.full_name, p.email, p.age, p.country,
    coalesce(a.total_orders, 0) AS total_orders,
    {_cents_to_decimal("coalesce(a.spent_cents, 0)", 20)} AS total_spent,
    CAST(CAST(coalesce({_round_div("a.spent_cents * 10000", "a.line_count")}, 0) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(14,6)) AS avg_order_value,
    coalesce(a.total_products, 0) AS total_products, coalesce(a.total_quantity, 0) AS total_quantity,
    coalesce(a.unique_categories, 0) AS unique_categories,
    CASE WHEN coalesce(a.total_products, 0) = 0 THEN 0.0 ELSE a.unique_categories / a.total_products END AS product_diversity_score,
    CASE WHEN coalesce(a.spent_cents, 0) >= 200000 AND coalesce(a.total_orders, 0) >= 5 THEN 'premium'
         WHEN coalesce(a.spent_cents, 0) >= 50000 AND coalesce(a.total_orders, 0) >= 2 THEN 'regular'
         ELSE 'new' END AS customer_segment,
    ((CASE WHEN p.full_name IS NOT NULL AND p.full_name <> '' THEN 1 ELSE 0 END)
     + (CASE WHEN p.email IS NOT NULL AND p.email <> '' THEN 1 ELSE 0 END)
     + (CASE WHEN p.phone IS NOT NULL AND p.phone <> '' THEN 1 ELSE 0 END)
     + (CASE WHEN p.city IS NOT NULL AND p.city <> '' THEN 1 ELSE 0 END)
     + (CASE WHEN p.country IS NOT NULL AND p.country <> '' THEN 1 ELSE 0 END)) / 5.0 AS profile_completeness,
    least(100.0, (4 * coalesce(a.total_orders, 0) * 10000 + coalesce(a.spent_cents, 0)) / 10000.0) AS customer_activity_score
  FROM profiles p LEFT JOIN order_agg a ON a.customer_id = p.customer_id)"""

TRANSACTIONS_CTE = """tx AS (
  SELECT DISTINCT payment_id, customer_id, cart_id, ts, amount, lat, lon FROM payments
  WHERE lower(trim(status)) = 'captured' AND customer_id IS NOT NULL AND ts IS NOT NULL)"""

DAILY_VELOCITY_CTE = """daily AS (
  SELECT customer_id, CAST(ts AS DATE) AS day, count(*) AS n FROM tx GROUP BY ALL),
velocity_agg AS (
  SELECT customer_id, count(*) AS active_days, max(n) AS max_daily, sum(n) AS txns FROM daily GROUP BY customer_id),
velocity AS (
  SELECT m.customer_id, coalesce(v.active_days, 0) AS active_days, coalesce(v.max_daily, 0) AS max_daily,
    coalesce(v.txns / v.active_days, 0.0) AS avg_daily
  FROM metrics m LEFT JOIN velocity_agg v ON v.customer_id = m.customer_id)"""

def _trailing_counts(hours: int) -> str:
    """For every transaction, the same customer's transactions in (t - hours, t], by brute force."""
    return f"""SELECT a.payment_id, a.customer_id, a.ts, count(*) AS n
    FROM tx a JOIN tx b ON b.customer_id = a.customer_id
      AND b.ts > a.ts - INTERVAL {hours} HOUR AND b.ts <= a.ts
    GROUP BY a.payment_id, a.customer_id, a.ts"""


BURST_CTE = f"""burst AS (
  SELECT customer_id, max(n) AS max_in_hour, max(n) >= 3 AS burst FROM ({_trailing_counts(1)}) GROUP BY customer_id)"""

TRAVEL_CTE = """located AS (
  SELECT payment_id, customer_id, ts, lat, lon,
    lag(payment_id) OVER w AS prev_payment_id, lag(ts) OVER w AS prev_ts,
    lag(lat) OVER w AS prev_lat, lag(lon) OVER w AS prev_lon
  FROM tx WHERE lat IS NOT NULL AND lon IS NOT NULL
  WINDOW w AS (PARTITION BY customer_id ORDER BY ts, payment_id)),
travel AS (
  SELECT * FROM (
    SELECT payment_id, prev_payment_id, customer_id,
      2 * 6371.0 * asin(sqrt(least(1.0, pow(sin((radians(lat) - radians(prev_lat)) / 2), 2)
        + cos(radians(prev_lat)) * cos(radians(lat)) * pow(sin((radians(lon) - radians(prev_lon)) / 2), 2)))) AS distance_km,
      (epoch_us(ts) - epoch_us(prev_ts)) / 60000000.0 AS gap_minutes
    FROM located WHERE prev_payment_id IS NOT NULL)
  WHERE distance_km > 1000 AND gap_minutes <= 360)"""

OFF_HOURS_CTE = """off_hours AS (
  SELECT customer_id, count(*) AS txn_count, count(*) FILTER (WHERE hour(ts) < 6 OR hour(ts) >= 22) AS off_hours_count,
    count(*) FILTER (WHERE hour(ts) < 6 OR hour(ts) >= 22) * 2 >= count(*) AS off_hours
  FROM tx GROUP BY customer_id)"""


def _scores_cte(medium: str = "0.60", high: str = "0.80", critical: str = "0.90") -> str:
    return f"""signals AS (
  SELECT m.*, v.max_daily, v.avg_daily, coalesce(b.burst, false) AS burst,
    m.customer_id IN (SELECT customer_id FROM travel) AS impossible_travel,
    coalesce(o.txn_count, 0) AS txns, coalesce(o.off_hours, false) AS off_hours_flag
  FROM metrics m JOIN velocity v USING (customer_id)
  LEFT JOIN burst b USING (customer_id) LEFT JOIN off_hours o USING (customer_id)),
flags AS (
  SELECT *,
    max_daily >= 5 AS r1,
    total_orders >= 10 AND burst AS r2,
    lower(coalesce(country, '')) NOT IN ('united states', 'canada', 'united kingdom') AS r3,
    impossible_travel AS r4,
    customer_segment = 'new' AND total_spent > 2000 AS r5,
    product_diversity_score > 0.9 AND total_orders >= 5 AS r6,
    profile_completeness < 0.5 AS r7,
    contains(coalesce(email, ''), 'temp') OR contains(coalesce(email, ''), 'disposable') AS r8,
    avg_order_value > 1000 AS r9,
    total_spent > 0 AND total_spent % 100 = 0 AS r10,
    txns > 0 AND off_hours_flag AS r11
  FROM signals),
dims AS (
  SELECT *,
    CAST(least(100, (CASE WHEN r1 THEN 60 ELSE 0 END) + (CASE WHEN r2 THEN 40 ELSE 0 END)) AS INTEGER) AS v100,
    CAST(least(100, (CASE WHEN r3 THEN 30 ELSE 0 END) + (CASE WHEN r4 THEN 70 ELSE 0 END)) AS INTEGER) AS g100,
    CAST(least(100, (CASE WHEN r5 THEN 50 ELSE 0 END) + (CASE WHEN r6 THEN 30 ELSE 0 END)) AS INTEGER) AS b100,
    CAST(least(100, (CASE WHEN r7 THEN 40 ELSE 0 END) + (CASE WHEN r8 THEN 60 ELSE 0 END)) AS INTEGER) AS p100,
    CAST(least(100, (CASE WHEN r9 THEN 40 ELSE 0 END) + (CASE WHEN r10 THEN 20 ELSE 0 END)) AS INTEGER) AS a100,
    CAST((CASE WHEN r11 THEN 30 ELSE 0 END) AS INTEGER) AS t100
  FROM flags),
composite AS (
  SELECT *, least(10000, 25 * v100 + 20 * g100 + 20 * b100 + 15 * p100 + 10 * a100 + 10 * t100) AS c10000 FROM dims),
scores AS (
  SELECT customer_id AS fraud_score_id, customer_id,
    CAST(CAST({_round_div("c10000", "100")} AS DECIMAL(38,0)) * 0.01 AS DECIMAL(3,2)) AS composite_risk_score,
    CASE WHEN c10000 >= round({critical} * 10000) THEN 'critical' WHEN c10000 >= round({high} * 10000) THEN 'high'
         WHEN c10000 >= round({medium} * 10000) THEN 'medium' ELSE 'low' END AS risk_level,
    CAST(v100 * 0.01 AS DECIMAL(3,2)) AS velocity_risk, CAST(g100 * 0.01 AS DECIMAL(3,2)) AS geographic_risk,
    CAST(b100 * 0.01 AS DECIMAL(3,2)) AS behavioral_risk, CAST(p100 * 0.01 AS DECIMAL(3,2)) AS profile_risk,
    CAST(a100 * 0.01 AS DECIMAL(3,2)) AS amount_risk, CAST(t100 * 0.01 AS DECIMAL(3,2)) AS temporal_risk,
    least(0.95, 0.5 + 0.45 * ({_round_div("c10000", "100")} / 100.0)) AS confidence,
    TIMESTAMP '2026-07-01 00:00:00' AS analyzed_at
  FROM composite)"""


_BASE = (LATEST_USERS, RAW_CUSTOMERS_CTE, LATEST_CARTS, CART_LINES, RAW_ORDERS_CTE, PROFILES_CTE, STG_ORDERS_CTE, METRICS_CTE)
_SIGNALS = (TRANSACTIONS_CTE, DAILY_VELOCITY_CTE, BURST_CTE, TRAVEL_CTE, OFF_HOURS_CTE)


def _scored(medium="0.60", high="0.80", critical="0.90") -> tuple[str, ...]:
    return _BASE + _SIGNALS + (_scores_cte(medium, high, critical),)


LOAD_RAW_CUSTOMERS = _with(LATEST_USERS, RAW_CUSTOMERS_CTE) + "SELECT * FROM raw_customers"
LOAD_RAW_ORDERS = _with(*_BASE[:5]) + "SELECT * FROM raw_orders"
STG_CUSTOMER_PROFILES = _with(LATEST_USERS, RAW_CUSTOMERS_CTE, PROFILES_CTE) + "SELECT * FROM profiles"
STG_ORDERS = _with(*_BASE[:5], STG_ORDERS_CTE) + "SELECT * FROM stg_orders"
CUSTOMER_METRICS = _with(*_BASE) + "SELECT * FROM metrics"
CAPTURED_TRANSACTIONS = _with(TRANSACTIONS_CTE) + "SELECT * FROM tx"
DAILY_VELOCITY = _with(*_BASE, TRANSACTIONS_CTE, DAILY_VELOCITY_CTE) + "SELECT customer_id, active_days, max_daily, avg_daily FROM velocity"
BURST_PATTERN = _with(TRANSACTIONS_CTE, BURST_CTE) + "SELECT * FROM burst"
IMPOSSIBLE_TRAVEL = _with(TRANSACTIONS_CTE, TRAVEL_CTE) + "SELECT * FROM travel"
OFF_HOURS_ACTIVITY = _with(TRANSACTIONS_CTE, OFF_HOURS_CTE) + "SELECT * FROM off_hours"
SCORE_CUSTOMERS = _with(*_scored()) + "SELECT * FROM scores"

# Ingest and masking

INGEST_SUMMARY = _with(*_BASE[:5]) + """SELECT
  (SELECT count(*) FROM shop_users) AS user_documents,
  (SELECT count(*) FROM carts) AS cart_documents,
  (SELECT count(*) FROM raw_customers) AS customers,
  (SELECT count(*) FROM latest_carts) AS carts_kept,
  (SELECT coalesce(sum(coalesce(len(products), 0)), 0) FROM latest_carts) AS lines_before_orphans,
  (SELECT count(*) FROM raw_orders) AS lines_saved,
  (SELECT coalesce(sum(coalesce(len(products), 0)), 0) FROM latest_carts) - (SELECT count(*) FROM raw_orders) AS orphan_lines"""

# Tokens of text split on white space as Python's str.split() understands it.
_TOKENS = r"regexp_extract_all({s}, '[^\s\x0b\x1c-\x1f\x85\p{{Z}}]+')"


def _mask_name(s: str) -> str:
    tokens = _TOKENS.format(s=s)
    return (
        f"CASE WHEN {s} IS NULL OR {s} = '' THEN {s} ELSE array_to_string(list_transform({tokens}, "
        f"lambda t: CASE WHEN length(t) > 1 THEN left(t, 1) || '***' ELSE t END), ' ') END"
    )


_LOCAL = "split_part(email, '@', 1)"

MASKED_CUSTOMER_EXPORT = _with(LATEST_USERS, RAW_CUSTOMERS_CTE) + f"""SELECT customer_id,
  CASE WHEN email IS NULL OR email = '' THEN NULL ELSE left(sha256(email || 'default_salt'), 16) END AS email_hash,
  CASE WHEN length(email) - length(replace(email, '@', '')) = 1 AND length({_LOCAL}) > 0
       THEN (CASE WHEN length({_LOCAL}) > 2 THEN left({_LOCAL}, 1) || '***' || right({_LOCAL}, 1)
                  ELSE left({_LOCAL}, 1) || '***' END) || '@' || split_part(email, '@', 2)
       ELSE email END AS email,
  CASE WHEN phone IS NULL OR phone = '' THEN phone
       WHEN length(regexp_replace(phone, '[^\\p{{Nd}}]', '', 'g')) >= 4
       THEN '***-***-' || right(regexp_replace(phone, '[^\\p{{Nd}}]', '', 'g'), 4)
       ELSE '***-***-****' END AS phone,
  {_mask_name("first_name")} AS first_name,
  {_mask_name("last_name")} AS last_name
FROM raw_customers"""

MASK_ADDRESSES = _with(LATEST_USERS, RAW_CUSTOMERS_CTE) + f"""SELECT customer_id,
  CASE WHEN len({_TOKENS.format(s="full_address")}) = 0 THEN full_address
       ELSE array_to_string(list_concat(['***'], {_TOKENS.format(s="full_address")}[2:]), ' ') END AS full_address_masked
FROM raw_customers"""

UPSERT_RAW_CUSTOMERS = LOAD_RAW_CUSTOMERS
STREAM_CUSTOMER_UPSERT = LOAD_RAW_CUSTOMERS

# Transaction signals

TRANSACTION_TIMELINE = _with(*_BASE, TRANSACTIONS_CTE) + """SELECT m.customer_id, coalesce(t.n, 0) AS txn_count,
  t.first_ts, t.last_ts, coalesce(t.times, CAST([] AS TIMESTAMP[])) AS timestamps
FROM metrics m LEFT JOIN (
  SELECT customer_id, count(*) AS n, min(ts) AS first_ts, max(ts) AS last_ts, list(ts ORDER BY ts) AS times
  FROM tx GROUP BY customer_id) t USING (customer_id)"""

TRANSACTION_PAGES = _with(TRANSACTIONS_CTE) + """SELECT customer_id, page, count(*) AS txn_count, min(ts) AS first_ts, max(ts) AS last_ts,
  list(ts ORDER BY ts) AS timestamps
FROM (SELECT customer_id, ts, (row_number() OVER (PARTITION BY customer_id ORDER BY ts, payment_id) - 1) // 1000 AS page FROM tx)
GROUP BY customer_id, page"""

ROLLING_VELOCITY = _with(TRANSACTIONS_CTE) + f"""SELECT customer_id, max(n) AS max_in_24h, max(n) >= 5 AS high_velocity
FROM ({_trailing_counts(24)}) GROUP BY customer_id"""

VELOCITY_ALERTS = _with(TRANSACTIONS_CTE) + f"""SELECT customer_id, min(ts) FILTER (WHERE n >= 5) AS first_alert_ts, max(n) AS max_in_24h
FROM ({_trailing_counts(24)}) GROUP BY customer_id HAVING max(n) >= 5"""

STREAM_VELOCITY_ALERTS = VELOCITY_ALERTS

AMOUNT_SPIKE = _with(TRANSACTIONS_CTE) + f"""SELECT payment_id, customer_id, ts, amount,
  CAST(CAST({_round_div("prev_cents * 10000", "3")} AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(24,6)) AS prev3_mean
FROM (
  SELECT *, CAST(round(amount * 100) AS HUGEINT) AS cents,
    sum(CAST(round(amount * 100) AS HUGEINT)) OVER w AS prev_cents, count(*) OVER w AS prev_n
  FROM tx WHERE amount IS NOT NULL
  WINDOW w AS (PARTITION BY customer_id ORDER BY ts, payment_id ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING))
WHERE prev_n = 3 AND cents * 3 > prev_cents * 3"""

NEW_CUSTOMER_HIGH_ACTIVITY = _with(TRANSACTIONS_CTE) + """SELECT customer_id, first_ts, orders_30d,
  CAST(spent_30d AS DECIMAL(30,2)) AS spent_30d, orders_30d >= 10 OR spent_30d > 2000 AS flagged
FROM (
  SELECT t.customer_id, f.first_ts,
    count(*) FILTER (WHERE t.ts < f.first_ts + INTERVAL 30 DAY) AS orders_30d,
    coalesce(sum(coalesce(t.amount, 0)) FILTER (WHERE t.ts < f.first_ts + INTERVAL 30 DAY), 0) AS spent_30d
  FROM tx t JOIN (SELECT customer_id, min(ts) AS first_ts FROM tx GROUP BY customer_id) f USING (customer_id)
  GROUP BY t.customer_id, f.first_ts)"""

STREAM_PAYMENTS_DEDUP = "SELECT DISTINCT * FROM payments"

STREAM_DAILY_VELOCITY = _with(TRANSACTIONS_CTE) + """SELECT customer_id, CAST(ts AS DATE) AS day, count(DISTINCT payment_id) AS txn_count
FROM tx GROUP BY ALL"""

# Scoring

_RULES = (
    (1, "HIGH_VELOCITY", "high"), (2, "BURST_PATTERN", "medium"), (3, "INTERNATIONAL_PROFILE", "low"),
    (4, "IMPOSSIBLE_TRAVEL", "high"), (5, "NEW_CUSTOMER_HIGH_SPENDING", "medium"), (6, "UNUSUAL_PRODUCT_DIVERSITY", "low"),
    (7, "INCOMPLETE_PROFILE", "medium"), (8, "SUSPICIOUS_EMAIL", "high"), (9, "HIGH_AVERAGE_ORDER", "medium"),
    (10, "ROUND_NUMBER_BIAS", "low"), (11, "OFF_HOURS_ACTIVITY", "low"),
)

_HITS = "hits AS (\n" + "\n  UNION ALL ".join(
    f"SELECT customer_id, {n} AS rule_number, '{name}' AS indicator_type, '{sev}' AS severity FROM flags WHERE r{n}"
    for n, name, sev in _RULES
) + ")"


def _scored_sql(body: str, *extra: str, medium="0.60", high="0.80", critical="0.90") -> str:
    return _with(*_scored(medium, high, critical), *extra) + body


FRAUD_RULE_HITS = _scored_sql("SELECT * FROM hits", _HITS)

FRAUD_FEATURES = _scored_sql(
    """SELECT f.customer_id, CAST(coalesce(f.age, 0) AS DOUBLE) AS age, CAST(f.profile_completeness AS DOUBLE) AS profile_completeness,
  CAST(f.total_spent AS DOUBLE) AS total_spent, CAST(f.total_orders AS DOUBLE) AS total_orders,
  CAST(f.avg_order_value AS DOUBLE) AS avg_order_value, CAST(f.product_diversity_score AS DOUBLE) AS product_diversity_score,
  CAST(f.customer_activity_score AS DOUBLE) AS customer_activity_score,
  s.velocity_risk::DOUBLE AS risk_velocity_risk, s.geographic_risk::DOUBLE AS risk_geographic_risk,
  s.behavioral_risk::DOUBLE AS risk_behavioral_risk, s.profile_risk::DOUBLE AS risk_profile_risk,
  s.amount_risk::DOUBLE AS risk_amount_risk, s.temporal_risk::DOUBLE AS risk_temporal_risk,
  CAST(f.max_daily AS DOUBLE) AS max_daily_transactions, CAST(f.avg_daily AS DOUBLE) AS avg_daily_transactions,
  CASE WHEN lower(coalesce(f.country, '')) NOT IN ('united states', 'canada') THEN 1.0 ELSE 0.0 END AS is_international,
  CASE WHEN f.customer_segment = 'premium' THEN 1.0 ELSE 0.0 END AS is_premium_customer,
  CASE WHEN f.r1 OR f.r2 OR f.r3 OR f.r4 OR f.r5 OR f.r6 OR f.r7 OR f.r8 OR f.r9 OR f.r10 OR f.r11 THEN 1.0 ELSE 0.0 END AS has_risk_indicators
FROM flags f JOIN scores s USING (customer_id)"""
)


def fraud_alerts_sql(medium="0.60", high="0.80", critical="0.90") -> str:
    return _scored_sql(
        f"""SELECT 'FRAUD_' || s.customer_id || '_' || epoch(TIMESTAMP '2026-07-01 00:00:00')::BIGINT AS alert_id,
  s.customer_id, m.full_name AS customer_name, s.risk_level, s.composite_risk_score AS risk_score,
  coalesce((SELECT list(indicator_type ORDER BY rule_number) FROM hits h WHERE h.customer_id = s.customer_id AND h.rule_number IN (
      SELECT rule_number FROM hits h2 WHERE h2.customer_id = s.customer_id ORDER BY rule_number LIMIT 3)), []) AS primary_indicators,
  CASE WHEN s.risk_level = 'critical' THEN 'IMMEDIATE_INVESTIGATION_REQUIRED' ELSE 'PRIORITY_REVIEW' END AS recommended_action,
  CASE WHEN s.composite_risk_score >= {critical} THEN 'P1_URGENT' WHEN s.composite_risk_score >= {high} THEN 'P2_HIGH'
       WHEN s.composite_risk_score >= {medium} THEN 'P3_MEDIUM' ELSE 'P4_LOW' END AS investigation_priority,
  TIMESTAMP '2026-07-01 00:00:00' AS alert_timestamp
FROM scores s JOIN metrics m USING (customer_id) WHERE s.risk_level IN ('high', 'critical')""",
        _HITS,
        medium=medium, high=high, critical=critical,
    )


FRAUD_ALERTS = fraud_alerts_sql()

FRAUD_METRICS = _scored_sql(
    """SELECT count(*) AS total_customers,
  count(*) FILTER (WHERE risk_level = 'low') AS low_count, coalesce(100.0 * count(*) FILTER (WHERE risk_level = 'low') / nullif(count(*), 0), 0) AS low_pct,
  count(*) FILTER (WHERE risk_level = 'medium') AS medium_count, coalesce(100.0 * count(*) FILTER (WHERE risk_level = 'medium') / nullif(count(*), 0), 0) AS medium_pct,
  count(*) FILTER (WHERE risk_level = 'high') AS high_count, coalesce(100.0 * count(*) FILTER (WHERE risk_level = 'high') / nullif(count(*), 0), 0) AS high_pct,
  count(*) FILTER (WHERE risk_level = 'critical') AS critical_count, coalesce(100.0 * count(*) FILTER (WHERE risk_level = 'critical') / nullif(count(*), 0), 0) AS critical_pct,
  coalesce(avg(composite_risk_score::DOUBLE), 0) AS avg_risk_score,
  count(*) FILTER (WHERE risk_level IN ('high', 'critical')) AS high_risk_customers,
  coalesce(100.0 * count(*) FILTER (WHERE risk_level IN ('high', 'critical')) / nullif(count(*), 0), 0) AS fraud_detection_rate
FROM scores"""
)

STREAM_FRAUD_RESCORING = _scored_sql(
    "SELECT customer_id, composite_risk_score, risk_level, velocity_risk, geographic_risk, behavioral_risk, "
    "profile_risk, amount_risk, temporal_risk, confidence, analyzed_at FROM scores"
)

# Marts

SEGMENTATION_CTE = """seg AS (
  SELECT m.customer_id, m.full_name, m.email, m.age, m.country, m.total_orders, m.total_spent, m.avg_order_value,
    m.product_diversity_score, m.customer_segment, m.customer_activity_score, m.profile_completeness,
    coalesce(s.risk_level, 'low') AS risk_level, coalesce(s.composite_risk_score, 0) AS fraud_risk_score,
    CASE WHEN m.total_spent >= 10000 THEN 'VIP' WHEN m.total_spent >= 5000 THEN 'High Value'
         WHEN m.total_spent >= 1000 THEN 'Medium Value' ELSE 'Standard' END AS value_tier,
    CAST(ntile(5) OVER (ORDER BY m.total_orders DESC, m.customer_id) AS INTEGER) AS frequency_score,
    CAST(ntile(5) OVER (ORDER BY m.total_spent DESC, m.customer_id) AS INTEGER) AS monetary_score,
    CASE WHEN m.total_spent > 5000 THEN 1 ELSE 0 END AS is_high_value,
    CASE WHEN m.total_orders >= 10 THEN 1 ELSE 0 END AS is_frequent_buyer,
    CASE WHEN coalesce(s.risk_level, 'low') IN ('high', 'critical') THEN 1 ELSE 0 END AS is_high_risk
  FROM metrics m LEFT JOIN scores s USING (customer_id))"""

FRAUD_ANALYTICS_CTE = """fa AS (
  SELECT m.customer_id, m.full_name, m.email, m.customer_segment, m.total_spent, m.total_orders,
    s.composite_risk_score, s.risk_level, s.velocity_risk, s.geographic_risk, s.behavioral_risk, s.profile_risk,
    s.amount_risk, s.temporal_risk,
    CASE s.risk_level WHEN 'critical' THEN 'BLOCK_IMMEDIATELY' WHEN 'high' THEN 'MANUAL_REVIEW'
         WHEN 'medium' THEN 'ENHANCED_MONITORING' ELSE 'STANDARD' END AS action_required,
    CASE WHEN s.risk_level = 'critical' AND m.total_spent > 5000 THEN 1 WHEN s.risk_level = 'critical' THEN 2
         WHEN s.risk_level = 'high' AND m.total_spent > 2000 THEN 3 WHEN s.risk_level = 'high' THEN 4 ELSE 5 END AS investigation_priority,
    CASE WHEN s.velocity_risk > 0.7 THEN 'Velocity' WHEN s.geographic_risk > 0.7 THEN 'Geographic'
         WHEN s.behavioral_risk > 0.7 THEN 'Behavioral' WHEN s.amount_risk > 0.7 THEN 'Amount'
         ELSE 'Multiple Factors' END AS primary_risk_factor,
    s.analyzed_at
  FROM metrics m JOIN scores s USING (customer_id))"""

HIGH_VALUE_CTE = """hv AS (
  SELECT m.customer_id, m.full_name, m.email, m.country, m.total_orders, m.total_spent, m.avg_order_value,
    m.customer_segment, s.risk_level,
    CASE WHEN m.total_spent >= 10000 THEN 'Tier 1 - VIP' WHEN m.total_spent >= 5000 THEN 'Tier 2 - Premium'
         ELSE 'Tier 3 - Gold' END AS customer_tier,
    CASE WHEN s.risk_level IN ('high', 'critical') THEN 'High Fraud Risk'
         WHEN m.total_orders = 1 THEN 'New Customer - Retention Risk'
         WHEN m.total_orders < 3 THEN 'Low Engagement' ELSE 'Stable' END AS retention_status
  FROM metrics m LEFT JOIN scores s USING (customer_id) WHERE m.total_spent >= 2000)"""

_MARTS = (SEGMENTATION_CTE, FRAUD_ANALYTICS_CTE, HIGH_VALUE_CTE)


def _mart_sql(body: str, medium="0.60", high="0.80", critical="0.90") -> str:
    return _scored_sql(body, *_MARTS, medium=medium, high=high, critical=critical)


CUSTOMER_SEGMENTATION = _mart_sql("SELECT * FROM seg")
FRAUD_ANALYTICS = _mart_sql("SELECT * FROM fa")
HIGH_VALUE_CUSTOMERS = _mart_sql("SELECT * FROM hv")

# Reports

_SUM30 = "CAST(sum(total_spent) AS DECIMAL(30,2))"

CUSTOMERS_BY_SEGMENT = _mart_sql("SELECT customer_segment, count(*) AS customers FROM seg GROUP BY 1")
REVENUE_BY_TIER = _mart_sql(f"SELECT value_tier, {_SUM30} AS total_revenue, count(*) AS customers FROM seg GROUP BY 1")
TOP_CUSTOMERS = _mart_sql(
    """SELECT CAST(row_number() OVER (ORDER BY total_spent DESC, customer_id) AS INTEGER) AS rank, customer_id,
  full_name AS customer, customer_segment AS segment, total_spent, total_orders AS orders
FROM seg ORDER BY total_spent DESC, customer_id LIMIT 10"""
)
ACTIVITY_DISTRIBUTION = _mart_sql(
    """SELECT CASE WHEN customer_activity_score >= 75 THEN 'Very Active' WHEN customer_activity_score >= 50 THEN 'Active'
  WHEN customer_activity_score >= 25 THEN 'Moderate' ELSE 'Low Activity' END AS activity_level, count(*) AS customers
FROM seg GROUP BY 1"""
)


def _mean3(col: str) -> str:
    """Mean of a two-place score, rounded half up to three places, in integer arithmetic."""
    total = f"sum(CAST(round({col} * 100) AS HUGEINT))"
    return f"CAST(CAST({_round_div(f'{total} * 10', 'count(*)')} AS DECIMAL(38,0)) * 0.001 AS DECIMAL(10,3))"


RISK_LEVEL_DISTRIBUTION = _mart_sql(
    f"SELECT risk_level, count(*) AS customers, {_mean3('composite_risk_score')} AS avg_risk_score FROM scores GROUP BY 1"
)
TOP_RISK_CUSTOMERS = _mart_sql(
    """SELECT CAST(row_number() OVER (ORDER BY fa.composite_risk_score DESC, fa.customer_id) AS INTEGER) AS rank,
  fa.customer_id, fa.full_name AS customer, fa.risk_level, CAST(fa.composite_risk_score AS DECIMAL(10,3)) AS risk_score,
  fa.action_required, seg.total_spent
FROM fa JOIN seg USING (customer_id) ORDER BY fa.composite_risk_score DESC, fa.customer_id LIMIT 20"""
)
RISK_FACTOR_BREAKDOWN = _mart_sql(
    " UNION ALL ".join(
        f"SELECT '{name}' AS risk_factor, {_mean3(col)} AS average_score FROM scores"
        for name, col in (
            ("Velocity", "velocity_risk"), ("Geographic", "geographic_risk"), ("Behavioral", "behavioral_risk"),
            ("Profile", "profile_risk"), ("Amount", "amount_risk"), ("Temporal", "temporal_risk"),
        )
    )
)
FRAUD_SUMMARY = _mart_sql(
    f"""SELECT count(*) AS total_analyzed, count(*) FILTER (WHERE risk_level IN ('high', 'critical')) AS high_risk,
  CAST(CAST({_round_div("count(*) FILTER (WHERE risk_level IN ('high', 'critical')) * 1000", "nullif(count(*), 0)")} AS DECIMAL(38,0)) * 0.1 AS DECIMAL(10,1)) AS high_risk_pct,
  {_mean3('composite_risk_score')} AS avg_risk_score
FROM scores"""
)
VIP_ANALYSIS = _mart_sql(f"SELECT customer_tier, retention_status, count(*) AS customers, {_SUM30} AS revenue FROM hv GROUP BY 1, 2")
REVENUE_AT_RISK = _mart_sql(
    f"SELECT retention_status, count(*) AS customers, {_SUM30} AS revenue_at_risk FROM hv WHERE retention_status <> 'Stable' GROUP BY 1"
)
SEGMENT_PERFORMANCE = _mart_sql(
    f"""SELECT customer_segment, value_tier, count(*) AS customers, {_SUM30} AS revenue,
  round(avg(customer_activity_score), 1) AS avg_activity FROM seg GROUP BY 1, 2"""
)
CUSTOMER_LIFECYCLE = _mart_sql(
    f"""SELECT CASE WHEN total_orders = 1 THEN '1 - New' WHEN total_orders BETWEEN 2 AND 3 THEN '2-3 - Growing'
  WHEN total_orders BETWEEN 4 AND 9 THEN '4-9 - Active' ELSE '10+ - Loyal' END AS lifecycle_stage,
  count(*) AS customers, {_SUM30} AS revenue FROM seg GROUP BY 1"""
)


def action_queue_sql(medium="0.60", high="0.80", critical="0.90") -> str:
    return _mart_sql(
        """SELECT CAST(row_number() OVER (ORDER BY investigation_priority, composite_risk_score DESC, customer_id) AS INTEGER) AS rank,
  customer_id, full_name, email, risk_level, composite_risk_score, action_required, total_spent
FROM fa WHERE action_required IN ('BLOCK_IMMEDIATELY', 'MANUAL_REVIEW')
ORDER BY investigation_priority, composite_risk_score DESC, customer_id LIMIT 10""",
        medium, high, critical,
    )


ACTION_QUEUE = action_queue_sql()


def _mean6(col: str) -> str:
    total = f"sum(CAST(round({col} * 100) AS HUGEINT))"
    return f"CAST(CAST({_round_div(f'{total} * 10000', 'count(*)')} AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(24,6))"


REVENUE_BY_SEGMENT_TIER = _mart_sql(
    f"""SELECT customer_segment, value_tier, count(*) AS customers, {_SUM30} AS total_revenue,
  {_mean6('total_spent')} AS avg_revenue_per_customer FROM seg GROUP BY 1, 2"""
)
RETENTION_RISK = _mart_sql(
    f"SELECT retention_status, customer_tier, count(*) AS customers, {_SUM30} AS at_risk_revenue FROM hv GROUP BY 1, 2"
)


def high_risk_customers_sql(medium="0.60", high="0.80", critical="0.90") -> str:
    return _mart_sql(
        "SELECT customer_id, full_name, composite_risk_score, risk_level FROM fa WHERE risk_level IN ('high', 'critical')",
        medium, high, critical,
    )


HIGH_RISK_CUSTOMERS = high_risk_customers_sql()
SEGMENT_LIFETIME_VALUE = _mart_sql(
    f"SELECT customer_segment, count(*) AS customers, {_mean6('total_spent')} AS avg_ltv FROM seg GROUP BY 1"
)
CUSTOMERS_BY_RETENTION = _mart_sql(
    "SELECT customer_id, full_name, total_spent, retention_status FROM hv WHERE retention_status = 'At Risk Customer'"
)
REVENUE_BY_REGION_MONTH = _with(*_BASE[:5]) + """SELECT region, CAST(date_trunc('month', created_at) AS DATE) AS month,
  count(*) AS lines, count(DISTINCT cart_id) AS carts, count(DISTINCT customer_id) AS customers,
  CAST(sum(line_total) AS DECIMAL(30,2)) AS revenue
FROM raw_orders GROUP BY 1, 2"""

_CHARGED = """charged AS (
  SELECT DISTINCT t.customer_id FROM tx t JOIN chargebacks c ON c.payment_id = t.payment_id
  WHERE lower(trim(c.reason_code)) = 'fraud')"""

CHARGEBACK_RATE_BY_RISK_LEVEL = _scored_sql(
    """SELECT s.risk_level, count(*) AS customers, count(c.customer_id) AS charged_back,
  count(c.customer_id) / count(*) AS rate
FROM scores s LEFT JOIN charged c USING (customer_id) GROUP BY 1""",
    _CHARGED,
)

REVENUE_RECONCILIATION = _mart_sql(
    """SELECT * FROM (
  SELECT m.customer_id, CAST(coalesce(l.total, 0) AS DECIMAL(20,2)) AS lines_total, m.total_spent AS metrics_total,
    seg.total_spent AS mart_total
  FROM metrics m LEFT JOIN (SELECT customer_id, sum(line_total) AS total FROM stg_orders GROUP BY 1) l USING (customer_id)
  LEFT JOIN seg USING (customer_id))
WHERE NOT (lines_total = metrics_total AND mart_total IS NOT DISTINCT FROM metrics_total)"""
)

PAYMENT_CART_RECONCILIATION = _with(*_BASE[:5], TRANSACTIONS_CTE) + """SELECT * FROM (
  SELECT t.payment_id, t.cart_id, t.customer_id, t.amount, CAST(o.cart_total AS DECIMAL(20,2)) AS cart_total,
    CAST(t.amount - o.cart_total AS DECIMAL(21,2)) AS difference
  FROM tx t LEFT JOIN (SELECT cart_id, sum(line_total) AS cart_total FROM raw_orders GROUP BY 1) o USING (cart_id))
WHERE cart_total IS NULL OR amount IS NULL OR amount <> cart_total"""

# Data quality

CUSTOMER_COMPLETENESS_CTE = """completeness AS (
  SELECT count(*) AS total_customers, count(*) FILTER (WHERE customer_id IS NULL) AS missing_customer_id,
    count(*) FILTER (WHERE email IS NULL OR email = '') AS missing_email,
    coalesce(100.0 * count(*) FILTER (WHERE email IS NULL OR email = '') / nullif(count(*), 0), 0) AS missing_email_pct,
    count(*) FILTER (WHERE phone IS NULL OR phone = '') AS missing_phone,
    coalesce(100.0 * count(*) FILTER (WHERE phone IS NULL OR phone = '') / nullif(count(*), 0), 0) AS missing_phone_pct,
    count(*) FILTER (WHERE country IS NULL OR country = '') AS missing_country,
    coalesce(100.0 * count(*) FILTER (WHERE country IS NULL OR country = '') / nullif(count(*), 0), 0) AS missing_country_pct
  FROM raw_customers)"""

TRANSACTION_INTEGRITY_CTE = f"""integrity AS (
  SELECT count(*) AS total_lines, count(*) FILTER (WHERE price <= 0) AS nonpositive_price,
    count(*) FILTER (WHERE quantity <= 0) AS nonpositive_quantity, count(*) FILTER (WHERE created_at IS NULL) AS null_created_at,
    count(*) FILTER (WHERE product_category IS NULL OR product_category = '') AS missing_category,
    count(*) FILTER (WHERE price > 10000) AS high_price,
    CAST(CAST({_round_div('sum(CAST(round(price * 100) AS HUGEINT)) * 10000', 'count(*)')} AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(14,6)) AS avg_price,
    max(price) AS max_price
  FROM raw_orders)"""

CHECKS_CTE = """checks AS (
  SELECT 'customer_id_integrity' AS check_name, CASE WHEN missing_customer_id > 0 THEN 'CRITICAL' ELSE 'PASS' END AS status,
    CASE WHEN missing_customer_id > 0 THEN missing_customer_id ELSE 0 END AS issue_count FROM completeness WHERE total_customers > 0
  UNION ALL SELECT 'email_completeness', CASE WHEN missing_email_pct > 20 THEN 'WARNING' ELSE 'PASS' END,
    CASE WHEN missing_email_pct > 20 THEN missing_email ELSE 0 END FROM completeness WHERE total_customers > 0
  UNION ALL SELECT 'geographic_completeness', 'INFO', 0 FROM completeness WHERE total_customers > 0
  UNION ALL SELECT 'no_data_found', 'CRITICAL', 1 FROM completeness WHERE total_customers = 0
  UNION ALL SELECT 'transaction_amounts', CASE WHEN nonpositive_price > 0 THEN 'CRITICAL' ELSE 'PASS' END,
    CASE WHEN nonpositive_price > 0 THEN nonpositive_price ELSE 0 END FROM integrity
  UNION ALL SELECT 'transaction_quantities', CASE WHEN nonpositive_quantity > 0 THEN 'CRITICAL' ELSE 'PASS' END,
    CASE WHEN nonpositive_quantity > 0 THEN nonpositive_quantity ELSE 0 END FROM integrity
  UNION ALL SELECT 'transaction_dates', CASE WHEN null_created_at > 0 THEN 'WARNING' ELSE 'PASS' END,
    CASE WHEN null_created_at > 0 THEN null_created_at ELSE 0 END FROM integrity
  UNION ALL SELECT 'high_amount_anomaly', CASE WHEN high_price * 100 > total_lines * 5 THEN 'WARNING' ELSE 'PASS' END,
    CASE WHEN high_price * 100 > total_lines * 5 THEN high_price ELSE 0 END FROM integrity)"""

GATE_CTE = """gate AS (
  SELECT count(*) AS total_checks, count(*) FILTER (WHERE status = 'PASS') AS checks_passed,
    coalesce(count(*) FILTER (WHERE status = 'PASS') / nullif(count(*), 0), 0) AS quality_score,
    CAST(coalesce(sum(issue_count) FILTER (WHERE status = 'CRITICAL'), 0) AS BIGINT) AS critical_issues,
    CAST(coalesce(sum(issue_count) FILTER (WHERE status = 'WARNING'), 0)
      + max(CASE WHEN check_name = 'no_data_found' THEN 1 ELSE 0 END) AS BIGINT) AS total_issues
  FROM checks)"""

_QUALITY = _BASE[:5] + (CUSTOMER_COMPLETENESS_CTE, TRANSACTION_INTEGRITY_CTE, CHECKS_CTE, GATE_CTE)

CUSTOMER_COMPLETENESS = _with(*_QUALITY) + "SELECT * FROM completeness"
TRANSACTION_INTEGRITY = _with(*_QUALITY) + "SELECT * FROM integrity"
SOURCE_QUALITY_CHECKS = _with(*_QUALITY) + "SELECT * FROM checks"
QUALITY_GATE = _with(*_QUALITY) + """SELECT total_checks, checks_passed, quality_score,
  CASE WHEN quality_score >= 0.9 THEN 'EXCELLENT' WHEN quality_score >= 0.7 THEN 'GOOD'
       WHEN quality_score >= 0.5 THEN 'FAIR' ELSE 'POOR' END AS quality_level,
  critical_issues, total_issues, critical_issues = 0 AND quality_score >= 0.7 AS can_continue
FROM gate"""

def _advice(key: str) -> str:
    return "'" + ADVICE[key].replace("'", "''") + "'"


QUALITY_RECOMMENDATIONS = _with(*_QUALITY) + f"""SELECT
  CASE WHEN g.quality_score > 0.8 THEN 'HIGH' ELSE 'MEDIUM' END AS customer_360_readiness,
  CASE WHEN g.critical_issues = 0 THEN 'READY' ELSE 'BLOCKED' END AS fraud_detection_readiness,
  q.quality_level AS data_governance_compliance, r.items AS recommendations, CAST(len(r.items) AS INTEGER) AS advice_count
FROM gate g, ({QUALITY_GATE}) q, (
  SELECT list_filter([
    CASE WHEN e THEN {_advice("email")} END,
    CASE WHEN a THEN {_advice("amount")} END,
    CASE WHEN lv IN ('EXCELLENT', 'GOOD', 'FAIR') THEN {_advice("level")} END,
    CASE WHEN NOT (e OR a OR lv IN ('EXCELLENT', 'GOOD', 'FAIR')) THEN {_advice("fallback")} END], lambda x: x IS NOT NULL) AS items
  FROM (SELECT coalesce(bool_or(check_name = 'email_completeness' AND status = 'WARNING'), false) AS e,
               coalesce(bool_or(check_name = 'high_amount_anomaly' AND status = 'WARNING'), false) AS a FROM checks),
       (SELECT CASE WHEN quality_score >= 0.9 THEN 'EXCELLENT' WHEN quality_score >= 0.7 THEN 'GOOD'
                    WHEN quality_score >= 0.5 THEN 'FAIR' ELSE 'POOR' END AS lv FROM gate)) r"""

RUN_EFFICIENCY = """SELECT task_run_id, run_id, task_id,
  CASE WHEN m IS NULL OR r IS NULL THEN NULL ELSE round(rate, 2) END AS processing_rate,
  CASE WHEN m IS NULL OR r IS NULL THEN NULL ELSE round(least(rate / 200, 2), 2) END AS rate_score,
  CASE WHEN m IS NULL OR r IS NULL THEN NULL ELSE round(15 / greatest(m, 1), 2) END AS time_score,
  CASE WHEN m IS NULL OR r IS NULL THEN NULL ELSE round((least(rate / 200, 2) + 15 / greatest(m, 1)) / 2, 2) END AS overall_efficiency,
  CASE WHEN m IS NULL OR r IS NULL THEN NULL ELSE m <= 15 END AS sla_met
FROM (SELECT *, execution_time_minutes AS m, CAST(records_processed AS DOUBLE) AS r,
        CASE WHEN execution_time_minutes > 0 THEN records_processed / execution_time_minutes ELSE 0 END AS rate
      FROM task_runs)"""

DUPLICATE_PAYMENT_IDS = "SELECT payment_id, count(*) AS occurrences FROM payments WHERE payment_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1"
REQUIRED_FIELD_NULLS = """SELECT 'shop_users' AS table_name, 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS null_rows FROM shop_users
UNION ALL SELECT 'shop_users', 'email', count(*) FILTER (WHERE email IS NULL) FROM shop_users
UNION ALL SELECT 'carts', 'id', count(*) FILTER (WHERE id IS NULL) FROM carts
UNION ALL SELECT 'carts', 'userId', count(*) FILTER (WHERE userId IS NULL) FROM carts
UNION ALL SELECT 'payments', 'payment_id', count(*) FILTER (WHERE payment_id IS NULL) FROM payments
UNION ALL SELECT 'payments', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM payments
UNION ALL SELECT 'payments', 'ts', count(*) FILTER (WHERE ts IS NULL) FROM payments
UNION ALL SELECT 'payments', 'amount', count(*) FILTER (WHERE amount IS NULL) FROM payments"""
ORPHAN_CARTS = """SELECT userId AS user_id, count(*) AS carts FROM carts
WHERE userId IS NOT NULL AND userId NOT IN (SELECT id FROM shop_users WHERE id IS NOT NULL) GROUP BY 1"""
PAYMENTS_WITHOUT_CART = """SELECT cart_id, count(DISTINCT payment_id) AS payments FROM payments
WHERE cart_id IS NOT NULL AND cart_id NOT IN (SELECT id FROM carts WHERE id IS NOT NULL) GROUP BY 1"""
UNEXPECTED_STATUS_VALUES = """SELECT status, count(*) AS occurrences FROM payments
WHERE status IS NOT NULL AND status NOT IN ('captured', 'declined', 'refunded') GROUP BY 1"""
AGE_RANGE_VIOLATIONS = _with(*_BASE) + "SELECT customer_id, age FROM metrics WHERE age < 18 OR age > 120"
NEGATIVE_REVENUE_CUSTOMERS = _mart_sql("SELECT customer_id, full_name, total_spent FROM seg WHERE total_spent < 0")

SHARED_IDENTITY_CLUSTERS = "WITH RECURSIVE " + LATEST_USERS + """,
links AS (
  SELECT id AS customer_id, 'phone:' || regexp_replace(phone, '[^0-9]', '', 'g') AS key FROM latest_users
  WHERE length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 7
  UNION SELECT id, 'card:' || regexp_replace(bank['cardNumber'], '[^0-9]', '', 'g') FROM latest_users
  WHERE length(regexp_replace(bank['cardNumber'], '[^0-9]', '', 'g')) >= 12),
edges AS (SELECT DISTINCT a.customer_id AS a, b.customer_id AS b FROM links a JOIN links b USING (key)),
reach(a, b) AS (SELECT a, b FROM edges UNION SELECT r.a, e.b FROM reach r JOIN edges e ON e.a = r.b),
labels AS (SELECT a AS customer_id, min(b) AS cluster_id FROM reach GROUP BY a),
sizes AS (SELECT cluster_id, count(*) AS cluster_size FROM labels GROUP BY 1)
SELECT customer_id, cluster_id, cluster_size FROM labels JOIN sizes USING (cluster_id) WHERE cluster_size >= 2"""
