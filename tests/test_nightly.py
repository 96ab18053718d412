"""Nightly updates: marts refreshed from new rows equal a full computation (all rows are made up for the test)."""

from __future__ import annotations

from carestar import jobs
from carestar.operators.copies import content_digest
from carestar.plans import nightly
from carestar.plans.warehouse import MART_NAMES, view_name
from carestar.schemas import STAR_SOURCE, STAR_TABLES
from tests.helpers import raw


def night(spark, **tables):
    return {t: raw(spark, t, tables.get(t, [])) for t in STAR_SOURCE.values()}


def visit(key, patient, provider="d1", kind="wellness", cost="10.00"):
    times = {"start": "2020-01-01T08:00:00Z", "stop": "2020-01-01T08:30:00Z"}
    return {"id": key, "patient": patient, "provider": provider, "payer": "y1", "encounterclass": kind, "total_claim_cost": cost, **times}


FIRST = {
    "patients": [{"id": "pa", "birthdate": "1980-01-01"}, {"id": "pb", "birthdate": "1990-01-01"}],
    "providers": [{"id": "d1", "name": "One"}, {"id": "d2", "name": "Idle"}],
    "payers": [{"id": "y1", "name": "Plan"}],
    "encounters": [visit("e1", "pa"), visit("e2", "pa"), visit("e3", "pb", kind=None)],
    "conditions": [{"patient": "pa", "code": "59621000", "start": "2020-02-01"}],
    "medications": [{"patient": "pa", "description": "Drug", "start": "2020-03-01"}, {"patient": "pb", "description": "Drug", "start": "2020-03-01"}],
}
SECOND = {
    "patients": [{"id": "pa", "birthdate": "1950-01-01"}, {"id": "pc", "birthdate": "2000-01-01"}],
    "providers": [{"id": "d3", "name": "New"}],
    "encounters": [visit("e1", "pb"), visit("e4", "pa"), visit("e5", "pc"), visit("e6", "pb", kind=None), visit("e7", None, provider="d3")],
    "allergies": [{"patient": "pb", "description": "Nuts"}, {"patient": "pb", "description": "Nuts"}],
    "medications": [{"patient": "pa", "description": "Drug", "start": "2020-02-10"}],
}


def published(wh):
    return {m: sorted(map(repr, wh.table(view_name(m)).collect())) for m in MART_NAMES}


def computed(wh):
    return {m: sorted(map(repr, wh.mart(m).collect())) for m in MART_NAMES}


def changes(df):
    return {r.mart_name.removeprefix("vw_"): tuple(r)[1:] for r in df.collect()}


def test_each_night_equals_a_full_computation(spark):
    wh = jobs.new_warehouse(spark, "nightly")
    one = changes(nightly.apply_exports(wh, night(spark, **FIRST)))
    assert published(wh) == computed(wh)
    assert one == {
        "hypertension_cohort_progression": (1, 1, 0),
        "medication_allergy_safety_alerts": (2, 2, 0),
        "provider_utilization_performance": (3, 3, 0),
        "payer_claim_leakage": (1, 1, 0),
    }

    two = changes(nightly.apply_exports(wh, night(spark, **SECOND)))
    assert published(wh) == computed(wh)
    # pa has an earlier prescription now, pb an allergy; both classes of d1 and the new d3 change, idle d2 does not
    assert two == {
        "hypertension_cohort_progression": (1, 1, 1),
        "medication_allergy_safety_alerts": (3, 2, 1),
        "provider_utilization_performance": (4, 3, 2),
        "payer_claim_leakage": (1, 1, 1),
    }
    seen = {(r.provider_name, r.encounter_class): r.unique_patients_treated for r in wh.table(view_name("provider_utilization_performance")).collect()}
    assert seen == {("One", "wellness"): 2, ("One", "Unassigned"): 1, ("Idle", "Unassigned"): 0, ("New", "wellness"): 0}

    before = {t: wh.rows(t) for t in STAR_TABLES}
    again = night(spark, **{t: rows[::-1] for t, rows in SECOND.items()})
    assert all(r[1:] == (0, 0) for r in changes(nightly.apply_exports(wh, again)).values())
    assert {t: wh.rows(t) for t in STAR_TABLES} == before


def test_a_delivery_stopped_before_its_rows_were_noted_adds_nothing_twice(spark, monkeypatch):
    wh = jobs.new_warehouse(spark, "nightly")
    wh.create()
    export = raw(spark, "allergies", SECOND["allergies"])
    append = wh.append_new

    def append_and_stop(*args, **options):
        append(*args, **options)
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(wh, "append_new", append_and_stop)
        try:
            nightly.deliver_events(wh, "fact_allergies", export)
        except InterruptedError:
            pass
    for _ in range(2):
        assert nightly.deliver_events(wh, "fact_allergies", export)[0].count() == 0
    assert wh.rows("fact_allergies") == 2


def test_content_digest_ignores_order_and_counts_repeats(spark):
    def digest(*rows):
        return content_digest(spark.createDataFrame(list(rows), "a string, b string").repartition(3))

    assert digest(("x", None), ("y", "")) == digest(("y", ""), ("x", None))
    others = [digest(("x", None)), digest(("x", None), ("x", None)), digest(("x", "")), digest((None, "x")), digest()]
    assert len(set(others)) == 5
