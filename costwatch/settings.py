"""Run parameters: the as-of date and every business threshold."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field
from decimal import Decimal


@dataclass(frozen=True)
class Settings:
    """Thresholds and the reporting date of one run.

    ``as_of`` replaces every "today" of the cost model: overdue checks,
    open accruals, days overdue and the run date of the exceptions summary.
    It is resolved once when the object is built, so one run never reads
    two clocks.
    """

    as_of: _dt.date = field(default_factory=_dt.date.today)
    # Cut-off for "overdue" in the invoice rule; defaults to as_of.
    overdue_cutoff: _dt.date | None = None
    # Budget use at or above this share of the revised budget is "near exhaustion".
    utilisation_warning: Decimal = Decimal("0.95")
    # Variation (budget) and amendment (contract) share above which a line is flagged.
    variation_spike: Decimal = Decimal("0.20")
    amendment_spike: Decimal = Decimal("0.20")
    # Cost-risk bands on the variance percentage: Low <= 5, Medium <= 10, else High.
    variance_bands: tuple[Decimal, Decimal] = (Decimal("5"), Decimal("10"))
    # Cash-risk bands on projected cash need in rupees: Medium above 20 Cr, High above 50 Cr.
    cash_bands: tuple[Decimal, Decimal] = (Decimal("200000000"), Decimal("500000000"))
    # Upper edges, in days overdue, of the 0-30, 31-60 and 61-90 aging buckets.
    aging_edges: tuple[int, int, int] = (30, 60, 90)
    # Cost escalation applied by the portfolio stress test.
    stress_factor: Decimal = Decimal("1.10")
    # Contracts above budget by more than this share are over-contracted.
    over_contracting: Decimal = Decimal("0.20")

    @property
    def cutoff(self) -> _dt.date:
        return self.overdue_cutoff or self.as_of
