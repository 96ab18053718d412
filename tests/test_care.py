"""Care analytics on hand-worked rows.

All people, places, codes and amounts are made up for the test; expected
values were worked out by hand from the rules the functions document.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from carestar.plans import care, star
from tests.helpers import raw
from tests.test_outcomes import key

D = Decimal
CLAIM = "id string, date string, patient string, payer string, billed_amount string, payer_paid string, reasoncode string"


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_continuity_counts_patients_with_two_visits(spark):
    providers = star.dim_providers(raw(spark, "providers", [
        {"id": "g1", "name": "One", "specialty": "GENERAL PRACTICE"},
        {"id": "g2", "name": "Two", "specialty": "GENERAL PRACTICE"},
        {"id": "c1", "name": "Heart", "specialty": "CARDIOLOGY"},
    ]))
    visits = [("pa", "g1"), ("pa", "g1"), ("pa", "c1"), ("pb", "g1"), ("pc", "g1"), ("pc", None), ("pc", "gone")]
    encounters = star.fact_encounters(raw(spark, "encounters", [
        {"id": f"e{i}", "patient": p, "provider": d} for i, (p, d) in enumerate(visits)
    ]))
    assert rows(care.provider_continuity_of_care(providers, encounters)) == {
        (key("g1"), "One", 2, 3, 6, D("50.00")),
        (key("g2"), "Two", 0, 0, 0, None),
    }


def test_lag_from_first_diagnosis_to_first_later_procedure(spark):
    diagnoses = star.diagnosis_rows(raw(spark, "conditions", [
        {"patient": "pa", "code": "1", "start": "2020-01-10"},
        {"patient": "pa", "code": "1", "start": "2020-03-01"},
        {"patient": "pb", "code": "1", "start": "2020-01-01"},
        {"patient": "pc", "code": "1", "start": "2020-01-01"},
        {"patient": "pa", "code": "2", "start": "soon"},
    ], ordered=False))
    claims = spark.createDataFrame([
        ("1", "2020-01-09T10:00:00Z", "pa", None, None, None, "1"),
        ("2", "2020-01-10T10:00:00Z", "pa", None, None, None, "1"),
        ("3", "2020-01-06T10:00:00Z", "pb", None, None, None, "1"),
        ("3", "2020-01-06T10:00:00Z", "pb", None, None, None, "1"),
        ("4", "2020-01-06T10:00:00Z", "pc", None, None, None, ""),
        ("5", "2020-01-06T10:00:00Z", "pa", None, None, None, "2"),
    ], CLAIM)
    assert rows(care.diagnosis_to_procedure_lag(diagnoses, claims)) == {
        ("1", 3, 2, D("2.50"), D("2.50")),
        ("2", 0, 0, None, None),
    }


def test_procedure_claims_count_once_per_id(spark):
    payers = star.dim_payers(raw(spark, "payers", [{"id": "y1", "name": "Plan"}, {"id": "y2", "name": "Idle"}]))
    claims = spark.createDataFrame([
        ("1", None, "pa", "y1", "100.00", "40", None),
        ("1", None, "pa", "y1", "100.00", "40", None),
        ("2", None, "pa", "y1", "50", "n/a", None),
        ("3", None, "pa", "y1", "10.005", "20", None),
        ("4", None, "pa", "", "7", "7", None),
        ("5", None, "pa", "gone", "7", "7", None),
    ], CLAIM)
    assert rows(care.payer_procedure_leakage(payers, claims)) == {
        (key("y1"), "Plan", 3, D("160.01"), D("60.00"), D("50.01"), D("37.50")),
        (key("y2"), "Idle", 0, None, None, None, None),
    }


def test_census_counts_midnights(spark):
    organizations = star.dim_organizations(raw(spark, "organizations", [{"id": "o1", "name": "Clinic"}]))
    stays = [
        ("pa", "o1", "2020-01-01T10:00:00Z", "2020-01-03T00:00:00Z"),
        ("pa", "o1", "2020-01-02T00:00:00Z", "2020-01-02T01:00:00Z"),
        ("pb", "o1", "2020-01-01T23:00:00Z", "2020-01-03T00:00:01Z"),
        ("pb", "o1", "2020-01-05T10:00:00Z", "2020-01-05T12:00:00Z"),
        ("pb", "o1", "2020-01-07T00:00:00Z", "2020-01-07T00:00:00Z"),
        ("pb", "o1", "2020-01-09T00:00:00Z", "2020-01-08T00:00:00Z"),
        ("pb", "o1", "2020-01-09T00:00:00Z", None),
        ("pb", "gone", "2020-01-01T10:00:00Z", "2020-01-03T00:00:00Z"),
    ]
    encounters = star.fact_encounters(raw(spark, "encounters", [
        {"id": f"e{i}", "patient": p, "organization": o, "start": a, "stop": b} for i, (p, o, a, b) in enumerate(stays)
    ]))
    assert rows(care.facility_daily_census(organizations, encounters)) == {
        (key("o1"), "Clinic", dt.date(2020, 1, 2), 3, 2),
        (key("o1"), "Clinic", dt.date(2020, 1, 3), 1, 1),
    }


def test_pairs_of_conditions(spark):
    codes = {"pa": ["2", "1", "1", "3"], "pb": ["1", "2"], "pc": ["3"], "pd": ["1"]}
    diagnoses = star.diagnosis_rows(raw(
        spark, "conditions", [{"patient": p, "code": c} for p, own in codes.items() for c in own], ordered=False
    ))
    assert rows(care.comorbidity_pairs(diagnoses)) == {
        ("1", "2", 2, 3, 2, 4 * 2 / 6),
        ("1", "3", 1, 3, 2, 4 * 1 / 6),
        ("2", "3", 1, 2, 2, 1.0),
    }
