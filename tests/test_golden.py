"""A small hand-worked case through the star builders and the four marts.

All people, codes and amounts are made up for the test.  Expected values were
worked out by hand from the rules each function documents.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from carestar.functions.parsing import md5_key
from carestar.plans import marts, reports, star
from tests.helpers import raw

AS_OF = dt.date(2025, 2, 28)
D = Decimal


@pytest.fixture(scope="module")
def case(spark):
    patients = raw(spark, "patients", [
        {"id": "p1", "gender": "F", "birthdate": "1980-02-28", "deathdate": ""},
        {"id": "p1", "gender": "F", "birthdate": "1980-02-28", "deathdate": ""},
        {"id": "p2", "gender": "M", "birthdate": "2000-02-29", "deathdate": ""},
        {"id": "p3", "gender": "M", "birthdate": "1950-06-15", "deathdate": "2022-06-14"},
        {"id": "p4", "gender": "F", "birthdate": "1990-12-31", "deathdate": None},
    ])
    conditions = raw(spark, "conditions", [
        {"patient": "p1", "code": "59621000", "start": "2020-03-10"},
        {"patient": "p1", "code": "38341003", "start": "2021-01-01"},
        {"patient": "p2", "code": "38341003", "start": "2021-06-01"},
        {"patient": "p3", "code": "59621000", "start": "2019-01-01"},
        {"patient": "p4", "code": "44054006", "start": "2020-01-01"},
        {"patient": "p9", "code": "59621000", "start": "2020-01-01"},
    ], ordered=False)
    observations = raw(spark, "observations", [
        {"patient": "p1", "code": "8480-6", "value": "139.994", "date": "2020-01-01T08:00:00Z"},
        {"patient": "p1", "code": "8480-6", "value": "139.995", "date": "2020-01-05T23:30:00Z"},
        {"patient": "p1", "code": "8462-4", "value": "95", "date": "2020-02-01T08:00:00Z"},
        {"patient": "p2", "code": "8480-6", "value": "180", "date": "2021-06-01T09:00:00Z"},
        {"patient": "p2", "code": "29463-7", "value": "150", "date": "2021-05-01T09:00:00Z"},
        {"patient": "p3", "code": "8462-4", "value": "90", "date": "2019-01-01T00:00:00Z"},
        {"patient": "p3", "code": "8480-6", "value": "", "date": "2018-01-01T00:00:00Z"},
    ], ordered=False)
    medications = raw(spark, "medications", [
        {"patient": "p1", "description": "Lisinopril", "start": "2020-03-01T08:00:00Z"},
        {"patient": "p1", "description": "Penicillin V", "start": "2020-03-15T08:00:00Z"},
        {"patient": "p1", "description": "Penicillin V", "start": "2020-03-15T17:00:00Z"},
        {"patient": "p2", "description": "Amlodipine", "start": "2021-06-01T10:00:00Z"},
        {"patient": "p4", "description": "Ibuprofen", "start": "2020-05-05T10:00:00Z"},
        {"patient": "p9", "description": "Aspirin", "start": "2020-05-05T10:00:00Z"},
    ], ordered=False)
    allergies = raw(spark, "allergies", [
        {"patient": "p1", "description": "Allergy to penicillin", "start": "2010-01-01"},
        {"patient": "p1", "description": "Pollen", "start": "2023-01-01"},
        {"patient": "p4", "description": None, "start": "2015-01-01"},
    ], ordered=False)
    providers = raw(spark, "providers", [
        {"id": "d1", "specialty": "GENERAL PRACTICE"},
        {"id": "d2", "specialty": "CARDIOLOGY"},
    ])
    payers = raw(spark, "payers", [{"id": "y1"}, {"id": "y2"}, {"id": "y3"}])
    start = "2020-01-01T08:00:00Z"
    encounters = raw(spark, "encounters", [
        {"id": "e1", "patient": "p1", "provider": "d1", "payer": "y1", "encounterclass": "wellness",
         "start": start, "stop": "2020-01-01T08:15:00Z", "total_claim_cost": "100.00", "payer_coverage": "80.00"},
        {"id": "e2", "patient": "p1", "provider": "d1", "payer": "y1", "encounterclass": "wellness",
         "start": start, "stop": "2020-01-01T08:30:30Z", "total_claim_cost": "50.01", "payer_coverage": "0.00"},
        {"id": "e3", "patient": "p2", "provider": "d1", "payer": "y1", "encounterclass": None,
         "start": start, "stop": "2020-01-01T08:10:00Z", "total_claim_cost": "200.00", "payer_coverage": ""},
        {"id": "e4", "patient": "p3", "provider": "d1", "payer": "y2", "encounterclass": "emergency",
         "start": start, "stop": None, "total_claim_cost": "0.00", "payer_coverage": "0.00"},
        {"id": "e5", "patient": "p4", "provider": "d9", "payer": "y9", "encounterclass": "wellness",
         "start": start, "stop": "2020-01-01T09:00:00Z", "total_claim_cost": "999.00", "payer_coverage": "0.00"},
    ])
    return {
        "patients": star.dim_patients(patients, AS_OF),
        "diagnoses": star.diagnosis_rows(conditions),
        "labs": star.lab_rows(observations),
        "prescriptions": star.prescription_rows(medications),
        "allergies": star.allergy_rows(allergies),
        "providers": star.dim_providers(providers),
        "payers": star.dim_payers(payers),
        "encounters": star.fact_encounters(encounters),
    }


def key(spark, natural_id):
    return spark.range(1).select(md5_key(F.lit(natural_id))).first()[0]


def by_id(spark, rows, key_col, id_map):
    keys = {key(spark, i): i for i in id_map}
    return {keys[r[key_col]]: r for r in rows}


def test_patient_ages(spark, case):
    rows = case["patients"].collect()
    ages = {r.patient_id: r.current_or_death_age for r in rows}
    assert ages == {"p1": 45, "p2": 24, "p3": 71, "p4": 34}


def test_hypertension_cohort(spark, case):
    c = case
    rows = marts.hypertension_cohort_progression(
        c["patients"], c["diagnoses"], c["labs"], c["prescriptions"]
    ).collect()
    got = by_id(spark, rows, "patient_key", ["p1", "p2", "p3"])
    assert set(got) == {"p1", "p2", "p3"}
    assert got["p1"].elevated_bp_date == dt.datetime(2020, 1, 5, 23, 30)
    assert (got["p1"].diagnosis_date, got["p1"].rx_date) == (dt.date(2020, 3, 10), dt.date(2020, 3, 15))
    assert (got["p1"].days_to_diagnosis, got["p1"].days_to_prescription) == (65, 5)
    assert got["p2"].elevated_bp_date is None and got["p2"].days_to_prescription == 0
    assert got["p3"].elevated_bp_date == dt.datetime(2019, 1, 1)
    assert got["p3"].days_to_diagnosis == 0 and got["p3"].rx_date is None


def test_same_day_variant(spark, case):
    c = case
    rows = marts.hypertension_cohort_progression(
        c["patients"], c["diagnoses"], c["labs"], c["prescriptions"], same_day=True
    ).collect()
    got = by_id(spark, rows, "patient_key", ["p1", "p2", "p3"])
    assert got["p2"].elevated_bp_date == dt.datetime(2021, 6, 1, 9)
    assert got["p2"].days_to_diagnosis == 0


@pytest.mark.parametrize("rows_per_task", [marts.PATIENT_ROWS_PER_TASK, 1])
def test_safety_alerts(spark, case, rows_per_task):
    c = case
    rows = marts.medication_allergy_safety_alerts(
        c["patients"], c["prescriptions"], c["allergies"], rows_per_task
    ).collect()
    names = {key(spark, p): p for p in ["p1", "p2", "p4"]}
    got = sorted(
        (names[r.patient_key], r.documented_allergy, r.prescribed_medication,
         str(r.prescription_start_date), r.alert_severity.split(":")[0])
        for r in rows
    )
    assert got == sorted([
        ("p1", "Allergy to penicillin", "Lisinopril", "2020-03-01", "HIGH RISK"),
        ("p1", "Pollen", "Lisinopril", "2020-03-01", "HIGH RISK"),
        ("p1", "Allergy to penicillin", "Penicillin V", "2020-03-15", "HIGH RISK"),
        ("p1", "Pollen", "Penicillin V", "2020-03-15", "HIGH RISK"),
        ("p2", "No Documented Allergy", "Amlodipine", "2021-06-01", "LOW RISK"),
        ("p4", "No Documented Allergy", "Ibuprofen", "2020-05-05", "LOW RISK"),
    ])


def test_active_allergen_screen(spark, case):
    c = case
    rows = reports.active_drug_allergy_alerts(
        c["patients"], c["prescriptions"], c["allergies"], AS_OF
    ).collect()
    assert [(r.prescribed_medication, r.documented_allergy, r.allergen) for r in rows] == [
        ("Penicillin V", "Allergy to penicillin", "penicillin")
    ]


def test_provider_utilization(spark, case):
    rows = marts.provider_utilization_performance(case["providers"], case["encounters"]).collect()
    names = {key(spark, "d1"): "d1", key(spark, "d2"): "d2"}
    got = sorted(
        (names[r.provider_key], r.encounter_class, r.total_encounters, r.unique_patients_treated,
         r.avg_encounter_duration_minutes, r.total_revenue_generated)
        for r in rows
    )
    assert got == sorted([
        ("d1", "wellness", 2, 1, D("22.75"), D("150.01")),
        ("d1", "Unassigned", 1, 1, D("10.00"), D("200.00")),
        ("d1", "emergency", 1, 1, None, D("0.00")),
        ("d2", "Unassigned", 0, 0, None, D("0.00")),
    ], key=str)


def test_payer_leakage(spark, case):
    rows = marts.payer_claim_leakage(case["payers"], case["encounters"]).collect()
    got = by_id(spark, rows, "payer_key", ["y1", "y2", "y3"])
    y1, y2, y3 = got["y1"], got["y2"], got["y3"]
    assert (y1.total_claims, y1.gross_billed_amount, y1.total_insurance_payout) == (3, D("350.01"), D("80.00"))
    assert (y1.total_patient_out_of_pocket, y1.insurance_coverage_pct) == (D("70.01"), D("22.86"))
    assert y1.avg_patient_out_of_pocket_per_visit == D("35.01")
    assert (y2.total_claims, y2.gross_billed_amount, y2.insurance_coverage_pct) == (1, D("0.00"), None)
    assert y2.avg_patient_out_of_pocket_per_visit == D("0.00")
    assert y3.total_claims == 0 and y3.gross_billed_amount is None and y3.insurance_coverage_pct is None


def test_cohort_keeps_patients_without_an_onset_date(spark):
    patients = star.dim_patients(raw(spark, "patients", [{"id": "p"}, {"id": "q"}]), "2025-02-28")
    diagnoses = star.diagnosis_rows(raw(spark, "conditions", [{"patient": "p", "code": "59621000", "start": "soon"}]))
    labs = star.lab_rows(raw(spark, "observations", [
        {"patient": "p", "code": "8480-6", "value": "150", "date": "2020-01-01T00:00:00Z"}
    ]))
    drugs = star.prescription_rows(raw(spark, "medications", [{"patient": "p", "start": "2020-01-01"}]))
    rows = marts.hypertension_cohort_progression(patients, diagnoses, labs, drugs).collect()
    assert [(r.patient_key, r.elevated_bp_date, r.diagnosis_date, r.rx_date) for r in rows] == [
        (key(spark, "p"), None, None, None)
    ]


def test_drug_cost_counts_patients_of_unknown_payers_once(spark):
    payers = star.dim_payers(raw(spark, "payers", [{"id": "x", "name": "X"}, {"id": "idle", "name": "Idle"}]))
    drugs = star.prescription_rows(raw(spark, "medications", [
        {"patient": p, "payer": payer, "totalcost": "1.50"}
        for p, payer in [("a", "x"), ("a", "x"), ("b", "x"), ("a", None), ("a", "gone"), (None, "gone")]
    ]))
    assert {tuple(r) for r in reports.prescription_cost_by_payer(drugs, payers).collect()} == {
        ("x", "X", 3, Decimal("4.50"), 2), ("idle", "Idle", 0, None, 0), (None, None, 3, Decimal("4.50"), 1),
    }


def test_events_without_an_encounter_are_kept(spark):
    events = {"fact_diagnoses": raw(spark, "conditions", [{"patient": "p", "encounter": e} for e in ("e", "gone", None, None)])}
    encounters = star.fact_encounters(raw(spark, "encounters", [{"id": "e"}]))
    rows = reports.conform_event_fact_keys(events, encounters).collect()
    assert sorted((r.encounter_key or "", r.encounter_found) for r in rows) == sorted(
        [(key(spark, "e"), True), (key(spark, "gone"), False), ("", False), ("", False)]
    )


def test_cohort_per_age_band(spark, case):
    c = case
    cohort = marts.hypertension_cohort_progression(c["patients"], c["diagnoses"], c["labs"], c["prescriptions"])
    assert {tuple(r) for r in reports.cohort_progression_matrix(cohort).collect()} == {
        (40, "F", 1, 1, 1, D("65.00"), D("5.00")),
        (20, "M", 1, 0, 1, None, D("0.00")),
        (70, "M", 1, 1, 0, D("0.00"), None),
    }


def test_headline_figures(spark, case):
    c = case
    mart = marts.payer_claim_leakage(c["payers"], c["encounters"])
    high_risk = marts.high_risk_alert_counts(c["patients"], c["prescriptions"], c["allergies"])
    rows = reports.executive_overview(mart, high_risk).collect()
    assert [tuple(r) for r in rows] == [(4, D("350.01"), D("22.86"), 4, 1)]
