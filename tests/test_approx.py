"""Sketch-based dashboards against exact answers computed the plain way.

Distinct estimates are compared with exact distinct counts; percentiles must
rank within one percent of the exact rank, checked against a full sort of
each group's values.
"""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from carestar import jobs
from carestar.plans import approx
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.1")


def within(estimate: float, exact: int, tolerance: float) -> bool:
    return abs(estimate - exact) <= tolerance * exact


def rank_bounds(values: list, q: float) -> tuple:
    """Exact quantiles at q - 0.01 and q + 0.01 of sorted ``values``."""
    n = len(values)

    def at(p: float):
        return values[min(n - 1, max(0, math.ceil(p * n) - 1))]

    return at(q - 0.01), at(q + 0.01)


def test_unique_patients_per_provider(spark, folder):
    got = {r.provider_key: r for r in jobs.approx_unique_patients_per_provider(spark, folder).collect()}
    enc = jobs.Exports(spark, folder).fact_encounters("provider_key", "patient_key")
    exact = {
        r.provider_key: r
        for r in enc.where(F.col("provider_key").isNotNull())
        .groupBy("provider_key")
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("patient_key").alias("p"))
        .collect()
    }
    assert set(got) == set(exact)
    close = sum(within(got[k].patients_estimate, exact[k].p, 0.05) for k in exact)
    assert close >= 0.99 * len(exact)
    assert all(within(got[k].patients_estimate, exact[k].p, 0.10) for k in exact)
    assert all(got[k].encounters == exact[k].n for k in exact)


def test_distinct_patients_per_condition(spark, folder):
    got = {r.condition_code: r for r in jobs.approx_distinct_patients_per_condition(spark, folder).collect()}
    exact = {
        r.condition_code: r
        for r in jobs.Exports(spark, folder).diagnoses()
        .groupBy("condition_code")
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("patient_key").alias("p"))
        .collect()
    }
    assert set(got) == set(exact)
    for code, e in exact.items():
        assert got[code].diagnoses == e.n
        assert within(got[code].patients_estimate, e.p, 0.05 if e.p >= 100 else 0.10), code


def test_column_distinct_profile(spark, folder):
    got = {(r.table_name, r.column_name): r for r in jobs.approx_column_distinct_profile(spark, folder).collect()}
    exact = {(r.table_name, r.column_name): r for r in jobs.staging_column_profile(spark, folder).collect()}
    assert set(got) == set(exact)
    for key, e in exact.items():
        assert (got[key].rows, got[key].nulls) == (e.rows, e.nulls)
        tolerance = 0.05 if e.distinct_values >= 1000 else 0.10
        assert within(got[key].distinct_estimate, e.distinct_values, tolerance), key


def test_visit_duration_quantiles(spark, folder):
    got = {r.encounter_class: r for r in jobs.approx_visit_duration_quantiles(spark, folder).collect()}
    enc = jobs.Exports(spark, folder).fact_encounters(
        "encounter_class", "encounter_start_timestamp", "encounter_end_timestamp"
    )
    minutes = defaultdict(list)
    for r in enc.where(
        F.col("encounter_start_timestamp").isNotNull() & F.col("encounter_end_timestamp").isNotNull()
    ).collect():
        span = r.encounter_end_timestamp - r.encounter_start_timestamp
        minutes[r.encounter_class].append(span.total_seconds() / 60)
    assert set(got) == set(minutes)
    for cls, values in minutes.items():
        values.sort()
        assert got[cls].visits == len(values)
        for q, est in ((0.5, got[cls].p50), (0.9, got[cls].p90), (0.99, got[cls].p99)):
            lo, hi = rank_bounds(values, q)
            assert lo - 1e-9 <= est <= hi + 1e-9, (cls, q)


def test_bp_value_quantiles(spark, folder):
    got = {(r.loinc_code, r.year): r for r in jobs.approx_bp_value_quantiles(spark, folder).collect()}
    labs = jobs.Exports(spark, folder).labs()
    values = defaultdict(list)
    for r in labs.where(
        F.col("loinc_code").isin("8480-6", "8462-4")
        & F.col("numeric_value").isNotNull()
        & F.col("text_date").isNotNull()
    ).collect():
        values[(r.loinc_code, r.text_date.year)].append(float(r.numeric_value))
    assert set(got) == set(values)
    for key, vals in values.items():
        vals.sort()
        assert got[key].readings == len(vals)
        for q, est in ((0.5, got[key].p50), (0.9, got[key].p90)):
            lo, hi = rank_bounds(vals, q)
            assert lo <= est <= hi, (key, q)


def test_sketches_of_many_groups_are_not_all_held_at_once(spark):
    # made-up visits; d2 has no known patient
    visits = spark.createDataFrame([("d1", "pa"), ("d1", "pb"), ("d1", "pa"), ("d2", None)], "provider_key string, patient_key string")
    counted = approx.approx_unique_patients_per_provider(visits)
    assert {tuple(r) for r in counted.collect()} == {("d1", 3, 2.0), ("d2", 1, 0.0)}
    # This aggregate sorts the groups once a task has many; a hash aggregate would keep full sketches for all.
    assert "ObjectHashAggregate" in counted._jdf.queryExecution().executedPlan().toString()
