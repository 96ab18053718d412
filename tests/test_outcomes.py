"""Readmissions, hypertension control and procedure cost on hand-worked rows.

All people, places, codes and amounts are made up for the test; expected
values were worked out by hand from the rules the functions document.
"""

from __future__ import annotations

import hashlib
from decimal import Decimal

from carestar.plans import outcomes, star
from tests.helpers import raw

D = Decimal


def key(text: str) -> str:
    """The surrogate key of a natural id."""
    return hashlib.md5(text.encode()).hexdigest()


def test_next_admission_and_thirty_day_bound(spark):
    enc = raw(spark, "encounters", [
        # pa: readmitted exactly 30 days after discharge
        {"id": "s1", "patient": "pa", "provider": "d1", "payer": "y1", "encounterclass": "inpatient",
         "start": "2020-01-01T08:00:00Z", "stop": "2020-01-05T08:00:00Z"},
        {"id": "s1", "patient": "pa", "provider": "d1", "payer": "y1", "encounterclass": "inpatient",
         "start": "2020-01-01T08:00:00Z", "stop": "2020-01-05T08:00:00Z"},
        {"id": "s2", "patient": "pa", "provider": "d1", "payer": "y1", "encounterclass": "inpatient",
         "start": "2020-02-04T08:00:00Z", "stop": "2020-02-06T08:00:00Z"},
        {"id": "s3", "patient": "pa", "provider": "d1", "payer": "y1", "encounterclass": "inpatient",
         "start": "2020-06-01T08:00:00Z", "stop": "2020-06-02T08:00:00Z"},
        # an ambulatory visit between two stays is not a stay
        {"id": "a1", "patient": "pb", "provider": "d1", "payer": "y1", "encounterclass": "ambulatory",
         "start": "2021-01-10T08:00:00Z", "stop": "2021-01-10T09:00:00Z"},
        # padded, upper-case class; a missing end means discharge at admission
        {"id": "s4", "patient": "pb", "provider": "d2", "payer": None, "encounterclass": " INPATIENT ",
         "start": "2021-01-01T10:00:00Z", "stop": None},
        {"id": "s5", "patient": "pb", "provider": "d2", "payer": None, "encounterclass": "inpatient",
         "start": "2021-01-31T10:00:01Z", "stop": "2021-02-01T10:00:00Z"},
        # an end before the start also means discharge at admission
        {"id": "s6", "patient": "pc", "provider": "d2", "payer": "y1", "encounterclass": "inpatient",
         "start": "2022-03-01T10:00:00Z", "stop": "2022-02-01T10:00:00Z"},
        {"id": "s7", "patient": "pc", "provider": "d2", "payer": "y1", "encounterclass": "inpatient",
         "start": "2022-03-31T10:00:00Z", "stop": "2022-04-01T10:00:00Z"},
        # no start time: left out
        {"id": "s8", "patient": "pc", "provider": "d2", "payer": "y1", "encounterclass": "inpatient",
         "start": "", "stop": "2022-04-01T10:00:00Z"},
        # a stay within another one is passed over: the next stay readmits both
        {"id": "s9", "patient": "pd", "provider": "d3", "payer": "y1", "encounterclass": "inpatient",
         "start": "2022-05-01T10:00:00Z", "stop": "2022-05-20T10:00:00Z"},
        {"id": "s10", "patient": "pd", "provider": "d3", "payer": "y1", "encounterclass": "inpatient",
         "start": "2022-05-03T10:00:00Z", "stop": "2022-05-04T10:00:00Z"},
        {"id": "s11", "patient": "pd", "provider": "d3", "payer": "y1", "encounterclass": "inpatient",
         "start": "2022-06-01T10:00:00Z", "stop": "2022-06-02T10:00:00Z"},
    ])
    facts = star.fact_encounters(enc)
    flags = {
        r.encounter_key: r.readmitted
        for r in outcomes.stays_with_next_admission(facts).collect()
    }
    assert flags == {
        key("s1"): True, key("s2"): False, key("s3"): False,
        key("s4"): False, key("s5"): False,
        key("s6"): True, key("s7"): False,
        key("s9"): True, key("s10"): True, key("s11"): False,
    }
    providers = star.dim_providers(raw(spark, "providers", [{"id": "d1", "name": "One"}]))
    payers = star.dim_payers(raw(spark, "payers", [{"id": "y1", "name": "Plan"}]))
    rows = {
        (r.provider_key, r.payer_key): r
        for r in outcomes.encounter_readmissions(providers, payers, facts).collect()
    }
    assert set(rows) == {(key("d1"), key("y1")), (key("d2"), None), (key("d2"), key("y1")), (key("d3"), key("y1"))}
    d1 = rows[(key("d1"), key("y1"))]
    assert (d1.provider_name, d1.payer_name, d1.index_stays, d1.readmissions_30d) == ("One", "Plan", 3, 1)
    assert d1.readmission_rate_pct == D("33.33")
    d2 = rows[(key("d2"), key("y1"))]
    assert (d2.provider_name, d2.index_stays, d2.readmissions_30d) == (None, 2, 1)
    assert d2.readmission_rate_pct == D("50.00")
    # readmitting stays are s2 (after s1), s7 (after s6) and s11 (after s9 and s10); s3 is not one
    diagnoses = star.diagnosis_rows(raw(spark, "conditions", [
        {"patient": "pa", "encounter": "s2", "code": "A", "start": "2020-02-04"},
        {"patient": "pa", "encounter": "s2", "code": "A", "start": "2020-02-04"},
        {"patient": "pa", "encounter": "s2", "code": "B", "start": "2020-02-04"},
        {"patient": "pa", "encounter": "s3", "code": "C", "start": "2020-06-01"},
        {"patient": "pa", "encounter": "", "code": "D", "start": "2020-06-01"},
    ], ordered=False), conform_keys=True)
    reasons = {
        r.condition_code: (r.readmissions, r.patients)
        for r in outcomes.readmission_reasons(facts, diagnoses).collect()
    }
    assert reasons == {"A": (1, 1), "B": (1, 1), None: (2, 2)}


def test_hypertension_control_per_diagnosis_year(spark):
    patients = star.dim_patients(raw(spark, "patients", [
        {"id": p, "birthdate": "1970-01-01"} for p in ("p1", "p2", "p3", "p4")
    ]), "2025-02-28")
    diagnoses = star.diagnosis_rows(raw(spark, "conditions", [
        {"patient": "p1", "code": "59621000", "start": "2020-01-01"},
        {"patient": "p2", "code": "38341003", "start": "2020-05-01"},
        {"patient": "p3", "code": "59621000", "start": "2021-01-01"},
        {"patient": "p4", "code": "59621000", "start": "2021-03-01"},
        {"patient": "p5", "code": "59621000", "start": "2021-03-01"},
    ], ordered=False))
    prescriptions = star.prescription_rows(raw(spark, "medications", [
        {"patient": "p1", "description": "Drug A", "start": "2020-02-01T08:00:00Z"},
        {"patient": "p2", "description": "Drug B", "start": "2020-05-01T08:00:00Z"},
        {"patient": "p4", "description": "Drug C", "start": "2021-03-05T08:00:00Z"},
        {"patient": "p5", "description": "Drug C", "start": "2021-03-05T08:00:00Z"},
    ], ordered=False))
    labs = star.lab_rows(raw(spark, "observations", [
        # p1: a high reading before treatment, then two diastolic readings at
        # the same time: the higher one (95) is the latest, so not controlled
        {"patient": "p1", "code": "8480-6", "value": "150", "date": "2020-01-15T08:00:00Z"},
        {"patient": "p1", "code": "8480-6", "value": "135", "date": "2020-03-01T08:00:00Z"},
        {"patient": "p1", "code": "8462-4", "value": "85", "date": "2020-03-01T08:00:00Z"},
        {"patient": "p1", "code": "8462-4", "value": "95", "date": "2020-03-01T08:00:00Z"},
        # p2: readings later on the treatment day count; 139.994 rounds to 139.99
        {"patient": "p2", "code": "8480-6", "value": "139.994", "date": "2020-05-01T10:00:00Z"},
        {"patient": "p2", "code": "8462-4", "value": "89", "date": "2020-05-01T10:00:00Z"},
        {"patient": "p2", "code": "8462-4", "value": "N/A", "date": "2020-06-01T10:00:00Z"},
        # p4: only the systolic reading follows treatment
        {"patient": "p4", "code": "8480-6", "value": "120", "date": "2021-04-01T08:00:00Z"},
        {"patient": "p4", "code": "8462-4", "value": "80", "date": "2021-03-04T08:00:00Z"},
    ], ordered=False))
    status = {
        r.patient_key: r.controlled
        for r in outcomes.hypertension_control_status(patients, diagnoses, labs, prescriptions).collect()
    }
    assert status == {key("p1"): False, key("p2"): True, key("p3"): None, key("p4"): None}
    rows = {
        r.diagnosis_year: tuple(r)[1:]
        for r in outcomes.hypertension_control_rate(patients, diagnoses, labs, prescriptions).collect()
    }
    assert rows == {2020: (2, 2, 2, 1, D("50.00")), 2021: (2, 1, 0, 0, None)}


def test_procedure_cost_per_facility(spark):
    orgs = star.dim_organizations(raw(spark, "organizations", [
        {"id": "o1", "name": "North"}, {"id": "o2", "name": "South"}, {"id": "o3", "name": "Idle"},
    ]))
    sites = raw(spark, "encounters", [
        {"id": "e1", "organization": "o1"}, {"id": "e1", "organization": "o1"},
        {"id": "e2", "organization": "o2"}, {"id": "e3", "organization": "o9"},
    ], ordered=False).select("id", "organization").distinct()
    procedures = outcomes.procedure_rows(raw(spark, "procedures", [
        {"patient": "p1", "encounter": "e1", "base_cost": "100.00"},
        {"patient": "p1", "encounter": "e1", "base_cost": "200.005"},
        {"patient": "p2", "encounter": "e1", "base_cost": "$5"},
        {"patient": "p3", "encounter": "e2", "base_cost": "50.00"},
        {"patient": "p4", "encounter": "", "base_cost": "10.00"},
        {"patient": "p4", "encounter": "e9", "base_cost": "20.00"},
        {"patient": "p5", "encounter": "e3", "base_cost": "7.00"},
    ], ordered=False))
    rows = {
        r.organization_key: tuple(r)[1:]
        for r in outcomes.procedure_cost_by_organization(orgs, sites, procedures).collect()
    }
    assert rows == {
        key("o1"): ("North", 3, 2, D("300.01"), D("150.01")),
        key("o2"): ("South", 1, 1, D("50.00"), D("50.00")),
        key("o3"): ("Idle", 0, 0, D("0.00"), None),
        key("o9"): (None, 1, 1, D("7.00"), D("7.00")),
        None: ("Unlinked", 2, 1, D("30.00"), D("15.00")),
    }


def test_followup_gap_bounds(spark):
    patients = star.dim_patients(raw(spark, "patients", [
        {"id": "p1", "birthdate": "1950-01-01", "gender": "F"},
        {"id": "p2", "birthdate": "1955-06-01", "gender": "F"},
        {"id": "p3", "birthdate": "1980-01-01", "gender": "M"},
        {"id": "p4", "birthdate": "1981-01-01", "gender": "M"},
    ]), "2025-02-28")
    diagnoses = star.diagnosis_rows(raw(spark, "conditions", [
        {"patient": p, "code": "59621000", "start": "2020-01-01"} for p in ("p1", "p2", "p3", "p4")
    ], ordered=False))
    labs = star.lab_rows(raw(spark, "observations", [
        # p1: a reading on the diagnosis day is not follow-up; one 365 days later is
        {"patient": "p1", "code": "8480-6", "value": "150", "date": "2020-01-01T09:00:00Z"},
        {"patient": "p1", "code": "8462-4", "value": "", "date": "2020-12-31T23:59:59Z"},
        # p2: the first reading after diagnosis comes on day 366
        {"patient": "p2", "code": "8480-6", "value": "120", "date": "2021-01-01T00:00:00Z"},
        # p3: readings of another code do not count
        {"patient": "p3", "code": "29463-7", "value": "80", "date": "2020-02-01T00:00:00Z"},
        # p4: many readings on one day count once
        {"patient": "p4", "code": "8480-6", "value": "130", "date": "2020-03-01T08:00:00Z"},
        {"patient": "p4", "code": "8480-6", "value": "131", "date": "2020-03-01T09:00:00Z"},
    ], ordered=False))
    gaps = {
        r.patient_key: (r.first_followup_day and r.first_followup_day.isoformat(), r.followup_gap)
        for r in outcomes.followup_gap_worklist(patients, diagnoses, labs).collect()
    }
    assert gaps == {
        key("p1"): ("2020-12-31", False),
        key("p2"): ("2021-01-01", True),
        key("p3"): (None, True),
        key("p4"): ("2020-03-01", False),
    }
    rows = {
        (r.age_band, r.gender): tuple(r)[2:]
        for r in outcomes.hypertension_followup_gaps(patients, diagnoses, labs).collect()
    }
    # p1 is 75 and p2 69 on the report date; p3 and p4 are 45 and 44
    assert rows == {
        (70, "F"): (1, 1, 0, D("0.00")),
        (60, "F"): (1, 0, 1, D("100.00")),
        (40, "M"): (2, 1, 1, D("50.00")),
    }


def test_therapy_gaps(spark):
    prescriptions = star.prescription_rows(raw(spark, "medications", [
        # p1, Drug A: ended 2020-01-31; next starts 30 days later (no gap), then 31 days later
        {"patient": "p1", "description": "Drug A", "start": "2020-01-01T08:00:00Z", "stop": "2020-01-31T08:00:00Z"},
        {"patient": "p1", "description": "Drug A", "start": "2020-01-01T08:00:00Z", "stop": "2020-01-31T08:00:00Z"},
        {"patient": "p1", "description": "Drug A", "start": "2020-03-01T08:00:00Z", "stop": "2020-03-10T08:00:00Z"},
        {"patient": "p1", "description": "Drug A", "start": "2020-04-10T08:00:00Z", "stop": None},
        {"patient": "p1", "description": "Drug A", "start": "2021-01-01T08:00:00Z", "stop": "2021-01-02T08:00:00Z"},
        # another drug of the same patient is its own course
        {"patient": "p1", "description": "Drug B", "start": "2020-06-01T08:00:00Z", "stop": "2020-06-02T08:00:00Z"},
        {"patient": "p2", "description": "Drug A", "start": "2020-01-01T08:00:00Z", "stop": "2020-01-02T08:00:00Z"},
        {"patient": "p2", "description": "Drug A", "start": "2020-02-02T08:00:00Z", "stop": "2020-02-03T08:00:00Z"},
    ], ordered=False))
    rows = outcomes.medication_therapy_gaps(prescriptions).collect()
    gaps = {
        (r.patient_key, r.medication_name, r.previous_end.isoformat(), r.next_start.isoformat(), r.gap_days)
        for r in rows
    }
    assert len(rows) == 2
    assert gaps == {
        (key("p1"), "Drug A", "2020-03-10", "2020-04-10", 31),
        (key("p2"), "Drug A", "2020-01-02", "2020-02-02", 31),
    }


def test_therapy_gaps_are_covered_by_long_and_open_prescriptions(spark):
    def drug(name, start, stop):
        return {"patient": "p", "description": name, "start": f"{start}T08:00:00Z", "stop": stop and f"{stop}T08:00:00Z"}

    prescriptions = star.prescription_rows(raw(spark, "medications", [
        # The first runs until June, so nothing is missing before May; after June it is.
        drug("Long", "2020-01-01", "2020-06-30"),
        drug("Long", "2020-02-01", "2020-02-05"),
        drug("Long", "2020-05-01", "2020-05-05"),
        drug("Long", "2020-09-01", "2020-09-05"),
        drug("Open", "2020-01-01", None),
        drug("Open", "2020-02-01", "2020-02-05"),
        drug("Open", "2020-09-01", "2020-09-05"),
    ], ordered=False))
    rows = outcomes.medication_therapy_gaps(prescriptions).collect()
    assert [(r.medication_name, r.previous_end.isoformat(), r.next_start.isoformat(), r.gap_days) for r in rows] == [
        ("Long", "2020-06-30", "2020-09-01", 63)
    ]


def test_an_overlapping_stay_is_passed_over(spark):
    def stay(name, start, stop):
        return {"id": name, "patient": "p", "encounterclass": "inpatient", "start": f"{start}T08:00:00Z", "stop": f"{stop}T08:00:00Z"}

    encounters = star.fact_encounters(raw(spark, "encounters", [
        stay("a", "2020-01-01", "2020-01-10"),
        stay("b", "2020-01-05", "2020-01-12"),
        stay("c", "2020-01-20", "2020-01-21"),
    ]))
    stays = {r.encounter_key: r.readmitted for r in outcomes.stays_with_next_admission(encounters).collect()}
    assert stays == {key("a"): True, key("b"): True, key("c"): False}
