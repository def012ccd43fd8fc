"""riskfold: customer-risk analytics for an online shop, written as Spark jobs.

The library turns landed user and cart documents, a payment feed and a
chargeback feed into cleaned customer profiles, Customer 360 metrics, fraud
scores on six dimensions, data-quality verdicts and three published marts
with dashboard reports on top.  Every step is a DataFrame transformation
built from Spark's own expressions, so Catalyst plans the whole chain.
"""

from riskfold.config import DEFAULT, SENSITIVE, RiskConfig

__all__ = ["DEFAULT", "SENSITIVE", "RiskConfig"]
