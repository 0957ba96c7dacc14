"""Changes of a project's level of invoicing, and cost codes that overrun together: worked rows."""

import datetime as dt
from decimal import Decimal as D

import pytest

from costwatch import Settings
from costwatch.operators import overruns
from tests.builders import cr, tables

S = Settings(as_of=dt.date(2024, 12, 31))


def test_a_step_is_found_at_its_month(spark):
    levels = {"step": [10] * 4 + [0] + [10] * 2 + [70] * 5, "clean": [5] * 3 + [9] * 9, "flat": [5] * 12, "short": [None] * 2 + [1] * 9 + [50], "twice": [6] * 3 + [0] * 6 + [6] * 3}
    rows = [{"project_id": p, "invoice_date": dt.date(2024, m, 7), "invoice_amount": D(a)} for p, amounts in levels.items() for m, a in enumerate(amounts, 1) if a]
    later = [{"project_id": "clean", "invoice_date": dt.date(2025, 1, 1), "invoice_amount": D(999)}, {"project_id": "clean", "invoice_date": None, "invoice_amount": D(999)}]
    t = tables(spark, vendor_invoices=rows + later)
    got = {r.project_id: (r.change_month.month, r.mean_before, r.mean_after, r.unexplained) for r in overruns.spend_change_points(t, S).collect()}
    assert set(got) == {"step", "clean", "twice"}
    assert got["clean"] == pytest.approx((4, 5, 9, 0), abs=1e-9)
    assert got["step"][:3] == pytest.approx((8, 60 / 7, 70)) and 0 < got["step"][3] < 0.02
    assert got["twice"][0] == 4  # as good a split as that of month 10, and earlier


def test_codes_overrun_together(spark):
    # Per project, the codes that it has; an upper-case one overruns.
    projects = ["AB", "AB", "Ab", "ab", "aBc", "A", "C"]
    lines = [(f"P{k}", c) for k, codes in enumerate(projects) for c in codes]
    t = tables(spark, budget_cost_codes=[{"project_id": p, "cost_code": c.lower(), "revised_budget": cr(1)} for p, c in lines] + [{"project_id": "P0", "cost_code": "n", "revised_budget": None}],
               accruals=[{"accrual_id": f"{p}{c}", "project_id": p, "cost_code": c.lower(), "accrued_amount": cr(2 if c.isupper() else 1)} for p, c in lines])
    rows = [tuple(r) for r in overruns.codes_overrunning_together(t, S).collect()]
    assert rows == [("a", "b", 5, 3, 3, 2, pytest.approx(2 * 5 / 9))]
