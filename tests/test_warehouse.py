"""Landing, loading and reloading the stored warehouse."""

from __future__ import annotations

import hashlib
import tempfile

import pytest
from pyspark.sql import functions as F

from carestar import jobs
from carestar.plans import star
from carestar.plans.warehouse import NullKeyError, Warehouse
from tests.conftest import data_dir
from tests.helpers import raw


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


@pytest.fixture()
def wh(spark):
    root = tempfile.mkdtemp(prefix="carestar-wh-")
    sfx = root.rsplit("-", 1)[-1].replace("_", "")
    w = Warehouse(spark, root, star_db=f"dw_{sfx}", staging_db=f"st_{sfx}", as_of="2025-02-28")
    w.create()
    return w


def write_text(path: str, text: str) -> None:
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_insert_if_absent_keeps_stored_row(spark, wh):
    first = raw(spark, "patients", [{"id": "p1", "city": "Old", "birthdate": "1980-01-01"}])
    again = raw(spark, "patients", [{"id": "p1", "city": "New", "birthdate": "1980-01-01"},
                                   {"id": "p2", "city": "Else", "birthdate": "1990-01-01"}])
    wh.insert_if_absent("dim_patients", star.dim_patients(first, "2025-02-28"))
    wh.insert_if_absent("dim_patients", star.dim_patients(again, "2025-02-28"))
    cities = {r.patient_id: r.city for r in wh.table("dim_patients").collect()}
    assert cities == {"p1": "Old", "p2": "Else"}


def test_null_key_raises_before_writing(spark, wh):
    batch = spark.createDataFrame([(None, "x")], "payer_key string, payer_id string")
    batch = batch.select("payer_key", "payer_id", *[F.lit(None).cast("string").alias(c)
                                                     for c in ("payer_name", "city", "state")])
    with pytest.raises(NullKeyError):
        wh.insert_if_absent("dim_payers", batch)
    assert wh.rows("dim_payers") == 0


def test_upsert_replaces_matched_rows(spark, wh):
    one = raw(spark, "patients", [{"id": "p1", "city": "Old"}, {"id": "p2", "city": "Keep"}])
    two = raw(spark, "patients", [{"id": "p1", "city": "Mid"}, {"id": "p1", "city": "New"},
                                 {"id": "p3", "city": "Add"}])
    wh.upsert("dim_patients", star.latest_patients(one, "2025-02-28"))
    wh.upsert("dim_patients", star.latest_patients(two, "2025-02-28"))
    cities = {r.patient_id: r.city for r in wh.table("dim_patients").collect()}
    assert cities == {"p1": "New", "p2": "Keep", "p3": "Add"}


def test_reload_adds_nothing_and_repeats_keep_their_rows(spark):
    path = data_dir("odd")
    rows = {r.table_name: r for r in jobs.reload_star_no_change(spark, path).collect()}
    assert len(rows) == 9
    for r in rows.values():
        assert r.unchanged and r.rows_after_first == r.rows_after_second
    source = spark.read.parquet(f"{path}/raw_observations.parquet").count()
    assert rows["fact_lab_results"].rows_after_first == source


def test_load_reconciliation_balances(spark):
    for r in jobs.load_reconciliation(spark, data_dir("odd")).collect():
        assert r.source_rows == r.rejected_null_id + r.skipped_repeats + r.stored


def test_upsert_into_bucketed_fact_keeps_its_buckets(spark, wh):
    # made-up encounters; the second batch corrects e1 and adds e3
    one = raw(spark, "encounters", [
        {"id": "e1", "patient": "p1", "total_claim_cost": "10.00", "start": "2020-01-01T08:00:00Z"},
        {"id": "e2", "patient": "p2", "total_claim_cost": "20.00", "start": "2020-01-02T08:00:00Z"},
    ])
    two = raw(spark, "encounters", [
        {"id": "e1", "patient": "p1", "total_claim_cost": "11.00", "start": "2020-01-01T08:00:00Z"},
        {"id": "e3", "patient": "p3", "total_claim_cost": "30.00", "start": "2020-01-03T08:00:00Z"},
    ])
    buckets = wh.bucket_count("fact_encounters")
    assert buckets and wh.bucket_count("dim_patients") is None
    wh.upsert("fact_encounters", star.fact_encounters(one))
    wh.upsert("fact_encounters", star.fact_encounters(two))
    assert wh.bucket_count("fact_encounters") == buckets
    got = {r.encounter_key: str(r.total_claim_cost) for r in wh.table("fact_encounters").collect()}
    assert got == {md5("e1"): "11.00", md5("e2"): "20.00", md5("e3"): "30.00"}
    # every row sits in the bucket its key hashes to
    in_place = wh.table("fact_encounters").select(
        F.expr(f"pmod(hash(encounter_key), {buckets})").alias("bucket"),
        F.expr("cast(regexp_extract(input_file_name(), '_([0-9]+)(\\\\.c000)?\\\\.', 1) as int)").alias("file_bucket"),
    )
    assert in_place.where("file_bucket is null").count() == 0
    assert in_place.where("bucket != file_bucket").count() == 0


def test_inserted_fact_rows_land_in_their_buckets(spark, wh):
    # made-up encounters
    batch = raw(spark, "encounters", [
        {"id": f"e{i}", "patient": f"p{i % 3}", "start": "2020-01-01T08:00:00Z"} for i in range(40)
    ])
    wh.insert_if_absent("fact_encounters", star.fact_encounters(batch))
    buckets = wh.bucket_count("fact_encounters")
    placed = wh.table("fact_encounters").select(
        F.expr(f"pmod(hash(encounter_key), {buckets})").alias("bucket"),
        F.expr("cast(regexp_extract(input_file_name(), '_([0-9]+)(\\\\.c000)?\\\\.', 1) as int)").alias("file_bucket"),
    )
    assert placed.count() == 40
    assert placed.where("file_bucket is null or bucket != file_bucket").count() == 0
