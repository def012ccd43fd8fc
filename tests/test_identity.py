"""Identity clusters on chains of shared phone and card numbers."""

from datetime import datetime

from riskfold.operators import identity
from riskfold.schemas import SHOP_USERS


def test_chains_and_common_numbers_form_clusters(spark):
    # Made-up numbers: 1 to 40 share a phone or a card with the next in turn, 100 to 149 one phone, 200 and 201 one too short.
    people = []
    for i in range(1, 41):
        people.append((i, f"555-000-{i // 2:04}", f"4000 0000 0000 {(i - 1) // 2:04}"))
    people += [(i, "555 111 0000", None) for i in range(100, 150)] + [(200, "12345", None), (201, "12345", None), (300, None, None)]
    users = spark.createDataFrame([{"id": i, "phone": p, "bank": {"cardNumber": c}, "extracted_at": datetime(2026, 3, 1)} for i, p, c in people], SHOP_USERS)
    found = {r.customer_id: (r.cluster_id, r.cluster_size) for r in identity.shared_identity_clusters(users).collect()}
    assert found == {i: (1, 40) for i in range(1, 41)} | {i: (100, 50) for i in range(100, 150)}
