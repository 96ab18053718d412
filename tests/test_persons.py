"""Merged patients, hypertension scores and the research extract on small rows.

All people, identifiers and readings are made up for the test.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carestar.jobs import deidentified_research_extract, new_warehouse, undiagnosed_hypertension_scores
from carestar.plans import identity, research, screening
from carestar.plans.warehouse import Warehouse
from tests.conftest import data_dir
from tests.helpers import raw
from tests.test_outcomes import key


def test_histories_move_to_the_smallest_id(spark):
    exports = {
        "patients": raw(spark, "patients", [
            {"id": "b", "ssn": "1", "first": "Later"}, {"id": "a", "ssn": "1", "first": "Kept"},
            {"id": "c"}, {"id": "b", "passport": "P"}, {"id": "d", "passport": "P"},
        ]),
        "encounters": raw(spark, "encounters", [
            {"id": "e1", "patient": "a"}, {"id": "e2", "patient": "b"}, {"id": "e3", "patient": "gone"}, {"id": "e4"},
        ]),
        "conditions": raw(spark, "conditions", [{"patient": "d", "code": "1"}, {"patient": "d", "code": "1"}]),
        "medications": raw(spark, "medications", [{"patient": "c", "code": "2"}]),
        "allergies": raw(spark, "allergies", []),
        "observations": raw(spark, "observations", [{"patient": None, "code": "3"}]),
    }
    wh = new_warehouse(spark, "persons-test")
    got = {tuple(r) for r in identity.consolidate_patients(wh, exports).collect()}
    assert got == {(key("a"), 3, 2, 2, 0, 0, 0), (key("c"), 1, 0, 0, 1, 0, 0)}
    assert {r.first_name for r in wh.table("dim_patients").collect()} == {"Kept", None}
    moved = {(r.encounter_key, r.patient_key) for r in wh.table("fact_encounters").collect()}
    assert moved == {(key("e1"), key("a")), (key("e2"), key("a")), (key("e3"), key("gone")), (key("e4"), None)}
    crosswalk = {tuple(r) for r in wh.table(identity.CROSSWALK).collect()}
    assert crosswalk == {(key(p), key("c" if p == "c" else "a")) for p in "abcd"}
    for table in ("fact_diagnoses", "fact_lab_results"):
        built = wh.build(table, exports).drop("patient_key")
        assert built.exceptAll(wh.table(table).drop("patient_key")).isEmpty()
    assert wh.rows("fact_lab_results") == 1


@pytest.mark.parametrize("most", [identity.MOST_BROADCAST, 0])
def test_facts_do_not_move_to_meet_few_merged_patients(spark, monkeypatch, capsys, most):
    exports = {t: raw(spark, t, []) for t in ("encounters", "medications", "allergies", "observations")}
    exports["patients"] = raw(spark, "patients", [{"id": "a", "ssn": "1"}, {"id": "b", "ssn": "1"}])
    exports["conditions"] = raw(spark, "conditions", [{"patient": "b", "code": "1"}] * 3)
    appended, append = {}, Warehouse.append_new

    def noted(self, table, batch, *args, **options):
        appended[table] = batch
        return append(self, table, batch, *args, **options)

    monkeypatch.setattr(Warehouse, "append_new", noted)
    monkeypatch.setattr(identity, "MOST_BROADCAST", most)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        wh = new_warehouse(spark, "few-merged")
        got = [tuple(r) for r in identity.consolidate_patients(wh, exports).collect()]
        capsys.readouterr()
        appended["fact_diagnoses"].explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert got == [(key("a"), 2, 0, 3, 0, 0, 0)]
    assert ("SortMergeJoin" in capsys.readouterr().out) == (most == 0)


def test_small_groups_lose_their_state_or_leave(spark):
    people = [(f"p{i}", "F", 95 + i, "MA") for i in range(5)]
    people += [(f"q{i}", "M", 40, "MA" if i < 2 else None) for i in range(5)]
    people += [("r", "M", None, "MA"), ("s", None, 41, "NY")]
    patients = spark.createDataFrame(people, "patient_key string, gender string, current_or_death_age int, state string")
    diagnoses = spark.createDataFrame(
        [(p, "common") for p, *_ in people[:5]] * 2 + [(p, "also") for p, *_ in people[:6]]
        + [(p, "rare") for p in ("p0", "p1", "p2", "p3", "r", "s")] + [("p0", None), (None, "rare"), ("gone", "rare")],
        "patient_key string, condition_code string",
    )
    got = research.deidentified_patients(patients, diagnoses).collect()
    assert len({r.research_id for r in got}) == 10
    rows = sorted((r.age_band, r.gender, r.state or "", *r.condition_codes) for r in got)
    assert rows == [(40, "M", "")] * 4 + [(40, "M", "", "also")] + [(90, "F", "MA", "also", "common")] * 5


def test_the_stored_extract_is_ordered_by_its_random_ids(spark):
    extract = deidentified_research_extract(spark, data_dir("sf0.01"))
    ids = [r.research_id for r in extract.collect()]
    assert ids and len(set(ids)) == len(ids) and ids == [r.research_id for r in extract.collect()]
    assert extract.groupBy("age_band", "gender", "state").count().where("count < 5").isEmpty()


def test_diagnosed_patients_score_higher(spark):
    rows = undiagnosed_hypertension_scores(spark, data_dir("sf0.01")).collect()
    ill, well = ([r.score for r in rows if r.diagnosed is flag] for flag in (True, False))
    assert all(0 <= s <= 1 for s in ill + well)
    higher = sum((a > b) + (a == b) / 2 for a in ill for b in well)
    assert higher >= 0.9 * len(ill) * len(well) > 0


def test_own_diagnosis_leaves_the_score_alone(spark):
    kind = "patient_key string, diagnosed boolean, fold int, systolic double, diastolic double"
    people = [(f"p{i}", i % 3 == 0, i % 5, 115.0 + 25 * (i % 3 == 0) + i % 7, 75.0 + i % 4) for i in range(60)]
    people += [("one kind", False, 2, 150.0, None)]
    profiles = spark.createDataFrame(people, kind)
    changed = profiles.withColumn("diagnosed", F.col("diagnosed") != (F.col("patient_key") == "p4"))
    before, after = ({r.patient_key: r.score for r in screening.hypertension_scores(p).collect()} for p in (profiles, changed))
    assert before["p4"] == after["p4"] and before["p5"] != after["p5"]
    assert before["one kind"] > 0.5


def test_scores_without_both_kinds_of_patients(spark):
    kind = "patient_key string, diagnosed boolean, fold int, systolic double, diastolic double"
    for people in ([], [("a", True, 0, None, 80.0)], [("a", False, 0, 120.0, 80.0), ("b", False, 1, 120.0, 80.0)]):
        rows = screening.hypertension_scores(spark.createDataFrame(people, kind)).collect()
        assert len(rows) == len(people) and all(0 < r.score < 1 for r in rows)
