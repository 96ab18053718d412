"""Strict loads and repeated deliveries of event exports (all rows are made up for the test)."""

from __future__ import annotations

from carestar import jobs
from carestar.schemas import EXPORTS
from tests.helpers import raw


def test_redelivery_adds_nothing_and_genuine_repeats_stay(spark):
    wh = jobs.new_warehouse(spark, "deliveries")
    wh.create()
    visit = {"patient": "pa", "code": "1", "start": "2020-01-10"}
    january = raw(spark, "conditions", [visit, visit], ordered=False)
    february = raw(spark, "conditions", [visit, {**visit, "code": None}], ordered=False)
    added = [
        wh.append_events("fact_diagnoses", export, name).count()
        for export, name in ((january, "january"), (february, "february"), (january, "january"), (february, "february"))
    ]
    assert added == [2, 2, 0, 0]
    stored = wh.table("fact_diagnoses")
    assert stored.select("diagnosis_fact_key").distinct().count() == 4
    assert stored.where("condition_code is null").count() == 1


def test_strict_load_refuses_whole_tables(spark, tmp_path):
    rows = {
        "patients": [{"id": "pa", "birthdate": "1980-01-01"}, {"id": "pb", "birthdate": "long ago"}],
        "payers": [{"id": "y1", "name": "Plan"}, {"id": "y1", "name": "Plan"}],
        "conditions": [{"patient": "pa", "code": "1", "start": ""}],
    }
    for table in EXPORTS:
        raw(spark, table, rows.get(table, []), ordered=False).write.parquet(str(tmp_path / f"raw_{table}.parquet"))
    loaded = {r.table_name: tuple(r)[1:] for r in jobs.strict_star_load(spark, str(tmp_path)).collect()}
    assert loaded["dim_patients"] == (1, False, 0)
    assert loaded["dim_payers"] == (0, True, 1)
    assert loaded["fact_diagnoses"] == (0, True, 1)
    assert loaded["fact_encounters"] == (0, True, 0)
