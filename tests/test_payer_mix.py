"""Payer shares within encounter classes on hand-worked rows.

Payers, visits and amounts are made up for the test.
"""

from __future__ import annotations

import hashlib
from decimal import Decimal

from carestar.plans import reports, star
from tests.helpers import raw


def key(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


def test_shares_per_class(spark):
    payers = star.dim_payers(raw(spark, "payers", [{"id": "y1", "name": "Plan"}, {"id": "y2", "name": "Idle"}]))
    encounters = star.fact_encounters(raw(spark, "encounters", [
        {"id": "e1", "payer": "y1", "encounterclass": "wellness", "total_claim_cost": "100.00"},
        {"id": "e2", "payer": "y1", "encounterclass": " WELLNESS", "total_claim_cost": "50.00"},
        {"id": "e3", "payer": "y9", "encounterclass": "wellness", "total_claim_cost": "150.00"},
        {"id": "e4", "payer": "y1", "encounterclass": "", "total_claim_cost": "N/A"},
        {"id": "e5", "payer": None, "encounterclass": None, "total_claim_cost": "10.00"},
        {"id": "e6", "payer": "y1", "encounterclass": "inpatient", "total_claim_cost": "1.00"},
        {"id": "e7", "payer": "y1", "encounterclass": "inpatient", "total_claim_cost": "2.00"},
    ]))
    rows = {
        (r.encounter_class, r.payer_key): tuple(r)[2:]
        for r in reports.payer_mix_by_encounter_class(payers, encounters).collect()
    }
    D = Decimal
    assert rows == {
        ("wellness", key("y1")): ("Plan", 2, D("150.00"), D("66.67"), D("50.00")),
        ("wellness", key("y9")): (None, 1, D("150.00"), D("33.33"), D("50.00")),
        ("unknown", key("y1")): ("Plan", 1, None, D("50.00"), None),
        ("unknown", None): (None, 1, D("10.00"), D("50.00"), D("100.00")),
        ("inpatient", key("y1")): ("Plan", 2, D("3.00"), D("100.00"), D("100.00")),
    }
