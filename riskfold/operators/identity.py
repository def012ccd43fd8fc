"""Clusters of customers linked through a shared phone number or card number.

Every customer is linked with the smallest customer that has the same key, so a
key shared by very many customers gives one link for each of them and not one for
each pair.  Clusters are the connected components of these links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.functions.text import ascii_digits
from riskfold.operators.components import connected_components
from riskfold.operators.ingest import latest_user_documents
from riskfold.session import cut_lineage

MIN_PHONE_DIGITS = 7
MIN_CARD_DIGITS = 12


def identity_links(shop_users: DataFrame) -> DataFrame:
    """(customer_id, key) pairs: the phone and card keys of each customer's latest document."""
    latest = latest_user_documents(shop_users)
    phone = ascii_digits(F.col("doc.phone"))
    card = ascii_digits(F.col("doc.bank.cardNumber"))
    keys = F.array_compact(
        F.array(
            F.when(F.length(phone) >= MIN_PHONE_DIGITS, F.concat(F.lit("phone:"), phone)),
            F.when(F.length(card) >= MIN_CARD_DIGITS, F.concat(F.lit("card:"), card)),
        )
    )
    return latest.select(F.col("id").alias("customer_id"), F.explode(keys).alias("key"))


def shared_identity_clusters(shop_users: DataFrame) -> DataFrame:
    """Customers in clusters of two or more, with the cluster's smallest id and its size."""
    links = cut_lineage(identity_links(shop_users))
    # Stored, the smallest customers are an input of their own, so the join can divide a very common key.
    smallest = cut_lineage(links.groupBy("key").agg(F.min("customer_id").alias("smallest")))
    clusters = connected_components(links.join(smallest, "key").select("customer_id", "smallest"))
    sizes = clusters.groupBy("component").agg(F.count("*").alias("cluster_size"))
    return clusters.join(sizes, "component").select(F.col("id").alias("customer_id"), F.col("component").alias("cluster_id"), "cluster_size")
