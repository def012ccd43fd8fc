"""Cleaning of raw customers and raw order lines into the staging tables.

Both projections are single SQL statements, so each reaches the planner
in one call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskfold.functions.text import keep_phone_chars_sql, parse_iso_date_sql, title_case_sql
from riskfold.operators.ingest import line_total_sql

PROFILE_COLUMNS = (
    "customer_id", "full_name", "first_name", "last_name", "email", "phone", "birth_date", "age",
    "gender", "city", "state", "country", "postal_code", "full_address", "company_name",
    "job_title", "department", "university", "card_type", "card_last_4", "iban_country",
    "created_at", "updated_at",
)

def _trim(e: str) -> str:
    """Removes leading and trailing U+0020 only; tabs and other spaces stay."""
    return f"trim({e})"


def stg_customer_profiles(raw_customers: DataFrame) -> DataFrame:
    """Standard profiles: trimmed and cased text, phone digits, parsed birth dates.

    Rows without an id or whose raw email lacks '@' are dropped.
    """
    first = title_case_sql(_trim("first_name"))
    last = title_case_sql(_trim("last_name"))
    return raw_customers.sparkSession.sql(
        f"""SELECT customer_id, concat(first_name, ' ', last_name) AS full_name, {", ".join(PROFILE_COLUMNS[2:])}
        FROM (SELECT customer_id,
          {first} AS first_name, {last} AS last_name,
          lower({_trim("email")}) AS email, {keep_phone_chars_sql("phone")} AS phone,
          {parse_iso_date_sql("birth_date")} AS birth_date, age, lower({_trim("gender")}) AS gender,
          {title_case_sql(_trim("city"))} AS city, {title_case_sql(_trim("state"))} AS state,
          upper({_trim("country")}) AS country, {_trim("postal_code")} AS postal_code,
          {_trim("full_address")} AS full_address, {_trim("company_name")} AS company_name,
          {_trim("job_title")} AS job_title, {_trim("department")} AS department, {_trim("university")} AS university,
          lower({_trim("card_type")}) AS card_type, card_last_4, upper(iban_country) AS iban_country, created_at, updated_at
        FROM {{customers}} WHERE customer_id IS NOT NULL AND contains(email, '@'))""",
        customers=raw_customers,
    )


def stg_orders(raw_orders: DataFrame) -> DataFrame:
    """Clean order lines: a known customer, positive quantity and price, normalised text.

    ``calculated_line_total`` recomputes the line total from the cleaned parts;
    ``region`` is dropped.
    """
    return raw_orders.sparkSession.sql(
        f"""SELECT order_id, cart_id, line_number, customer_id, product_id, trim(product_name) AS product_name,
          lower(trim(product_category)) AS product_category, quantity, price, discount_percentage, line_total,
          {line_total_sql("price", "quantity", "discount_percentage")} AS calculated_line_total, created_at
        FROM {{orders}} WHERE customer_id IS NOT NULL AND quantity > 0 AND price > 0""",
        orders=raw_orders,
    )
