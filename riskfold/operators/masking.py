"""Masking jobs over customer tables, driven by a masking policy."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.functions.masking import hash_email, mask_address, mask_email, mask_name, mask_phone


@dataclass(frozen=True)
class MaskingPolicy:
    """What to mask.  Off by default, as the shop runs its analytics on clear data."""

    enabled: bool = False
    salt: str = "default_salt"
    mask_addresses: bool = False


def mask_customers(customers: DataFrame, policy: MaskingPolicy) -> DataFrame:
    """Adds ``email_hash`` from the clear email, then masks email, phone and names.

    Works on any table with ``email``, ``phone``, ``first_name`` and
    ``last_name``; does nothing when the policy is off.
    """
    if not policy.enabled:
        return customers
    masked = customers.withColumn("email_hash", hash_email(F.col("email"), policy.salt)).withColumns(
        {
            "email": mask_email(F.col("email")),
            "phone": mask_phone(F.col("phone")),
            "first_name": mask_name(F.col("first_name")),
            "last_name": mask_name(F.col("last_name")),
        }
    )
    if policy.mask_addresses and "full_address" in customers.columns:
        masked = masked.withColumn("full_address", mask_address(F.col("full_address")))
    return masked


def masked_customer_export(raw_customers: DataFrame, salt: str = "default_salt") -> DataFrame:
    """Raw customers with personal fields masked and a salted hash of the clear email."""
    masked = mask_customers(raw_customers, MaskingPolicy(enabled=True, salt=salt))
    return masked.select("customer_id", "email_hash", "email", "phone", "first_name", "last_name")


def mask_addresses(raw_customers: DataFrame) -> DataFrame:
    """The street part of each full address masked for export."""
    return raw_customers.select("customer_id", mask_address(F.col("full_address")).alias("full_address_masked"))
