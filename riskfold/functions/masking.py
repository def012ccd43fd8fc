"""Masking expressions for personal fields.

Each takes and returns a string column.  NULL and '' pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskfold.functions.text import NON_WHITESPACE_RUN

MASK = "***"


def hash_email(email: Column, salt: str) -> Column:
    """First 16 hex characters of SHA-256 over the email followed by the salt; NULL for '' or NULL."""
    digest = F.substring(F.sha2(F.concat(email, F.lit(salt)), 256), 1, 16)
    return F.when(email.isNotNull() & (email != ""), digest)


def mask_email(email: Column) -> Column:
    """``maria.lopez@shop.test`` becomes ``m***z@shop.test``.

    Only an email with exactly one '@' and a non-empty local part is masked;
    the last character is left out when the local part has at most two.
    """
    local = F.substring_index(email, "@", 1)
    domain = F.substring_index(email, "@", -1)
    one_at = (F.length(email) - F.length(F.regexp_replace(email, "@", ""))) == 1
    masked_local = F.when(
        F.length(local) > 2, F.concat(F.left(local, F.lit(1)), F.lit(MASK), F.right(local, F.lit(1)))
    ).otherwise(F.concat(F.left(local, F.lit(1)), F.lit(MASK)))
    return F.when(one_at & (F.length(local) > 0), F.concat(masked_local, F.lit("@"), domain)).otherwise(
        email
    )


def mask_phone(phone: Column) -> Column:
    """``***-***-`` plus the last four digits, or ``***-***-****`` with fewer than four."""
    digits = F.regexp_replace(phone, r"[^\p{Nd}]", "")
    masked = F.when(F.length(digits) >= 4, F.concat(F.lit("***-***-"), F.right(digits, F.lit(4)))).otherwise(
        F.lit("***-***-****")
    )
    return F.when(phone.isNull() | (phone == ""), phone).otherwise(masked)


def mask_name(name: Column) -> Column:
    """Each white-space separated token longer than one character becomes its first character + '***'."""
    tokens = F.regexp_extract_all(name, F.lit(NON_WHITESPACE_RUN), 0)
    masked = F.transform(
        tokens, lambda t: F.when(F.length(t) > 1, F.concat(F.left(t, F.lit(1)), F.lit(MASK))).otherwise(t)
    )
    return F.when(name.isNull() | (name == ""), name).otherwise(F.array_join(masked, " "))


def mask_address(address: Column) -> Column:
    """Replaces the first white-space separated token with '***' and joins tokens by single spaces."""
    tokens = F.regexp_extract_all(address, F.lit(NON_WHITESPACE_RUN), 0)
    rest = F.slice(tokens, 2, 1 << 30)
    masked = F.array_join(F.concat(F.array(F.lit(MASK)), rest), " ")
    return F.when(address.isNull() | (F.size(tokens) == 0), address).otherwise(masked)
