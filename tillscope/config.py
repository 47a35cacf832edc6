"""Business constants of the analytics, gathered in one frozen object.

Every operator takes a ``RetailConfig`` (default ``DEFAULT_CONFIG``) so a team can
change a threshold in one place. The defaults are the published business rules
of the loyalty programme this library models.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from decimal import Decimal


@dataclass(frozen=True)
class RetailConfig:
    # Day 1 of the purchase log is this calendar date.
    anchor_date: dt.date = dt.date(2024, 1, 1)
    # Last reported day (2025-11-30); later lines belong to a partial month.
    cutoff_day: int = 700
    # Commodity text that marks fuel lines, matched case-insensitively as a substring.
    fuel_pattern: str = "FUEL|GASOLINE"
    # Lines priced under this per unit are loyalty points or fuel, not goods.
    min_unit_price: Decimal = Decimal("0.05")
    # Quantities above this are keying errors.
    quantity_cap: int = 150
    # Lifecycle bands on days since the last purchase.
    active_max_days: int = 14
    at_risk_max_days: int = 30
    unknown_lapse_days: int = 999
    # The churn threshold chosen from the purchase-interval analysis.
    churn_threshold_days: int = 30
    # Recency score edges: <=7 -> 5, <=14 -> 4, <=30 -> 3, <=60 -> 2, else 1.
    recency_score_edges: tuple[int, int, int, int] = (7, 14, 30, 60)
    # Length of the "last twelve months" window, in days, ending on as_of.
    ltm_days: int = 365
    # Days before a campaign start and after its end compared for lift.
    campaign_window_days: int = 30
    # Candidate thresholds and the recency windows that test them.
    sensitivity_windows: tuple[tuple[int, int, int], ...] = ((15, 7, 15), (30, 15, 30), (90, 60, 90))
    coverage_thresholds: tuple[int, ...] = (14, 30, 90)
    # Purchase-interval histogram: bins of equal width on [low, high].
    histogram_bins: int = 60
    histogram_low: int = 0
    histogram_high: int = 120
    # Campaign description codes and their type labels.
    campaign_type_labels: dict = field(
        default_factory=lambda: {"TypeA": "Personalized", "TypeB": "Targeted", "TypeC": "Mass"}
    )

    def __hash__(self) -> int:
        return hash((self.anchor_date, self.cutoff_day, self.fuel_pattern))


DEFAULT_CONFIG = RetailConfig()
