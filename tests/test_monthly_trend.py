"""Monthly visit trend on hand-worked rows; visits and amounts are made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from carestar.plans import reports, star
from tests.helpers import raw


def test_months_classes_and_coverage(spark):
    encounters = star.fact_encounters(raw(spark, "encounters", [
        {"id": "e1", "patient": "p1", "encounterclass": "wellness", "start": "2020-01-31T23:59:59Z",
         "total_claim_cost": "100.00", "payer_coverage": "80.00"},
        {"id": "e2", "patient": "p1", "encounterclass": "Wellness ", "start": "2020-01-01T00:00:00Z",
         "total_claim_cost": "50.00", "payer_coverage": ""},
        {"id": "e3", "patient": "p2", "encounterclass": "wellness", "start": "2020-02-01T00:00:00Z",
         "total_claim_cost": "0.00", "payer_coverage": "0.00"},
        {"id": "e4", "patient": "p3", "encounterclass": None, "start": "2020-01-15T10:00:00Z",
         "total_claim_cost": "N/A", "payer_coverage": "1.00"},
        {"id": "e5", "patient": "p3", "encounterclass": "wellness", "start": "",
         "total_claim_cost": "10.00", "payer_coverage": "10.00"},
    ]))
    rows = {
        (r.month, r.encounter_class): tuple(r)[2:]
        for r in reports.monthly_encounter_trend(encounters).collect()
    }
    D = Decimal
    assert rows == {
        (dt.date(2020, 1, 1), "wellness"): (2, 1, D("150.00"), D("80.00"), D("53.33")),
        (dt.date(2020, 2, 1), "wellness"): (1, 1, D("0.00"), D("0.00"), None),
        (dt.date(2020, 1, 1), "unknown"): (1, 1, None, D("1.00"), None),
    }
