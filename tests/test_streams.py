"""Streams over several arriving files, stopped and restarted between them."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from carestar import jobs
from carestar.schemas import STAR_SCHEMAS
from carestar.streaming import ingest
from tests.conftest import as_multiset, data_dir


def split_export(spark, source_dir: str, table: str, parts: int) -> str:
    """Copy an export into a folder of ``parts`` files (stand-in for arriving exports)."""
    folder = tempfile.mkdtemp(prefix=f"carestar-{table}-")
    df = spark.read.parquet(f"{source_dir}/raw_{table}.parquet")
    df.repartition(parts).write.parquet(f"{folder}/all")
    return f"{folder}/all"


def test_encounter_ingest_survives_restarts(spark):
    src = data_dir("odd")
    folder = split_export(spark, src, "encounters", 4)
    files = sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))
    arriving = tempfile.mkdtemp(prefix="carestar-arrive-")
    run = tempfile.mkdtemp(prefix="carestar-stream-")
    for f in files:
        shutil.copy(f"{folder}/{f}", f"{arriving}/{f}")
        ingest.ingest_encounters(spark, arriving, f"{run}/fact", f"{run}/ckpt").awaitTermination()
    ingest.ingest_encounters(spark, arriving, f"{run}/fact", f"{run}/ckpt").awaitTermination()
    got = spark.read.schema(STAR_SCHEMAS["fact_encounters"]).parquet(f"{run}/fact")
    expected = jobs.fact_encounters(spark, src)
    assert got.count() == expected.count() == got.select("encounter_key").distinct().count()
    assert got.where("encounter_key is null").count() == 0
    # ids whose source rows are all identical land with exactly the batch values
    raw = spark.read.parquet(f"{src}/raw_encounters.parquet").where("id is not null")
    fixed = (
        raw.distinct().groupBy("id").count().where("count = 1")
        .select(F.md5("id").alias("encounter_key"))
    )
    assert as_multiset(got.join(fixed, "encounter_key", "left_semi").collect()) == as_multiset(
        expected.join(fixed, "encounter_key", "left_semi").collect()
    )


def test_observation_append_exactly_once(spark):
    src = data_dir("odd")
    folder = split_export(spark, src, "observations", 3)
    run = tempfile.mkdtemp(prefix="carestar-stream-")
    for _ in range(2):
        ingest.append_lab_results(
            spark, folder, f"{run}/labs", f"{run}/ckpt", max_files_per_trigger=1
        ).awaitTermination()
    got = spark.read.schema(STAR_SCHEMAS["fact_lab_results"]).parquet(f"{run}/labs")
    expected = jobs.Exports(spark, src).labs()
    assert got.count() == expected.count() == got.select("lab_fact_key").distinct().count()
    assert as_multiset(got.drop("lab_fact_key").collect()) == as_multiset(expected.collect())


def test_running_totals_match_batch(spark):
    src = data_dir("odd")
    folder = split_export(spark, src, "encounters", 3)
    run = tempfile.mkdtemp(prefix="carestar-stream-")
    ingest.payer_running_totals(
        spark, folder, f"{run}/totals", f"{run}/ckpt", max_files_per_trigger=1
    ).awaitTermination()
    got = spark.read.parquet(f"{run}/totals").collect()
    batch = ingest.payer_running_total_stream(
        spark.read.parquet(f"{src}/raw_encounters.parquet")
    ).collect()
    assert as_multiset(got) == as_multiset(batch)
