"""Parameters of a scoring run: weights, thresholds, detector settings, salt and time."""

from __future__ import annotations

import dataclasses
from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal


@dataclass(frozen=True)
class RiskConfig:
    """Everything that can change a result lives here, so one object reproduces a run.

    Thresholds and weights are decimals because the composite score is compared
    and stored as an exact two-place decimal.
    """

    # Risk-level thresholds on the composite score; below ``medium`` is ``low``.
    medium: Decimal = Decimal("0.60")
    high: Decimal = Decimal("0.80")
    critical: Decimal = Decimal("0.90")

    # Weights of the six dimensions in the composite score.
    w_velocity: Decimal = Decimal("0.25")
    w_geographic: Decimal = Decimal("0.20")
    w_behavioral: Decimal = Decimal("0.20")
    w_profile: Decimal = Decimal("0.15")
    w_amount: Decimal = Decimal("0.10")
    w_temporal: Decimal = Decimal("0.10")

    # Time the run is stamped with; a parameter so that reruns repeat exactly.
    as_of: datetime = datetime(2026, 7, 1, 0, 0, 0)

    # Salt appended to the clear email before hashing.
    salt: str = "default_salt"

    # Transaction pattern detectors.
    high_velocity_daily: int = 5
    burst_window_minutes: int = 60
    burst_min_transactions: int = 3
    travel_min_km: float = 1000.0
    travel_max_hours: float = 6.0
    business_hours_start: int = 6
    business_hours_end: int = 22
    rolling_window_hours: int = 24
    rolling_min_transactions: int = 5
    spike_factor: int = 3
    spike_lookback: int = 3
    new_customer_days: int = 30
    new_customer_orders: int = 10
    new_customer_spend: Decimal = Decimal("2000")

    # Stretches of time that split one customer's history across tasks.
    window_bucket_hours: int = 24
    slot_minutes: int = 10

    def with_thresholds(self, medium, high, critical) -> RiskConfig:
        return dataclasses.replace(
            self, medium=Decimal(str(medium)), high=Decimal(str(high)), critical=Decimal(str(critical))
        )


DEFAULT = RiskConfig()

# Lower thresholds under which high and critical customers actually occur; at the
# default thresholds the rule points cannot add up to a high composite score.
SENSITIVE = DEFAULT.with_thresholds("0.25", "0.40", "0.50")
