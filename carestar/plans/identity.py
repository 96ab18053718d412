"""Patient records that belong to one person, and the star with each person's history on one of them."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.functions.parsing import md5_key
from carestar.operators.components import connected_components
from carestar.plans import star
from carestar.plans.warehouse import Warehouse
from carestar.schemas import EVENT_FACTS, STAR_SOURCE

# Identifier columns that mark the same person across patient ids.
IDENTITY_COLUMNS = ("ssn", "drivers", "passport")


WHITE_SPACE = " \t\n\x0b\f\r"


def patient_identity_clusters(patients: DataFrame) -> DataFrame:
    """Cluster patient ids that share a social security, licence or passport number.

    Identifiers are compared after trimming white space; empty ones link
    nothing.  ``cluster_id`` is the smallest id of the cluster (code-point
    order, which is Spark's string order), ``cluster_size`` its number of ids.

    An identifier links each of its patients to the smallest of them, so one that
    very many records share gives one link per record, never one per pair.
    """
    ids = patients.where(F.col("id").isNotNull())
    values = [
        F.struct(F.lit(c).alias("kind"), F.btrim(F.col(c), F.lit(WHITE_SPACE)).alias("value"))
        for c in IDENTITY_COLUMNS
    ]
    shared = (
        ids.select("id", F.explode(F.array(*values)).alias("identifier"))
        .select("id", "identifier.*")
        .where("value <> ''")
    )
    least = shared.groupBy("kind", "value").agg(F.min("id").alias("least"), F.max("id").alias("most"))
    links = shared.join(least.where("least < most"), ["kind", "value"]).select("id", "least")
    components = connected_components(links, "id", "least")
    clustered = (
        ids.select("id").distinct()
        .join(components, F.col("id") == F.col("node"), "left")
        .select("id", F.coalesce("component", "id").alias("component"))
    )
    sizes = clustered.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return clustered.join(sizes, "component").select(
        F.col("id").alias("patient_id"),
        F.col("component").alias("cluster_id"),
        F.col("cluster_size").cast("bigint"),
    )


CROSSWALK = "patient_crosswalk"

# Up to so many merged patients are sent whole to every task (about 150 MB), so that no fact row moves to meet them.
MOST_BROADCAST = 1_000_000

# Facts whose rows follow their patient, with the name of their count per person.
PATIENT_FACTS = {
    "fact_encounters": "encounters",
    "fact_diagnoses": "diagnoses",
    "fact_prescriptions": "prescriptions",
    "fact_allergies": "allergies",
    "fact_lab_results": "lab_results",
}


def with_surviving_patient(fact: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """``fact`` with the rows of merged patients moved to the surviving one; all else stays as it is.

    Only merged keys are joined, so the facts of patients with one id (or none, or an unknown one) just pass.
    """
    merged = crosswalk.where("patient_key <> surviving_key")
    moved = fact.join(merged, "patient_key", "left")
    return moved.withColumn("patient_key", F.coalesce("surviving_key", "patient_key")).select(*fact.columns)


def consolidate_patients(wh: Warehouse, exports: Mapping[str, DataFrame]) -> DataFrame:
    """Store the patients and their facts with one patient per person, and count each person's rows.

    ``wh`` gets the table ``patient_crosswalk`` (each ``patient_key`` with its ``surviving_key``), the surviving
    patients' unchanged rows and the five facts, whose row keys stay the same.  The person keeps the smallest id.
    Returns ``patient_key, merged_ids`` and one count per fact, zero without rows.
    """
    wh.create()
    clusters = patient_identity_clusters(exports["patients"])
    keys = clusters.select(md5_key("patient_id").alias("patient_key"), md5_key("cluster_id").alias("surviving_key"))
    keys.write.format("parquet").mode("overwrite").saveAsTable(wh.table_name(CROSSWALK))
    crosswalk = wh.table(CROSSWALK)

    survivors = crosswalk.where("patient_key = surviving_key")
    wh.insert_if_absent("dim_patients", wh.build("dim_patients", exports).join(survivors, "patient_key", "left_semi"))
    few = crosswalk.where("patient_key <> surviving_key").count() <= MOST_BROADCAST
    for table in PATIENT_FACTS:
        # Events go straight to the bucket they are stored in, and stay there while their patient changes.
        placed = few and table in EVENT_FACTS
        if placed:
            fact = star.placed_events(table, exports[STAR_SOURCE[table]], wh.bucket_count(table))
        else:
            fact = wh.build(table, exports)
        moved = with_surviving_patient(fact, F.broadcast(crosswalk) if few else crosswalk)
        wh.append_new(table, moved, placed=placed)

    # Counted per table first, so a person with very many rows is a few rows by the time anything is joined.
    found = [
        wh.table(table).groupBy("patient_key").agg(F.count(F.lit(1)).alias(name)) for table, name in PATIENT_FACTS.items()
    ]
    ids = crosswalk.groupBy(F.col("surviving_key").alias("patient_key")).agg(F.count(F.lit(1)).alias("merged_ids"))
    people = wh.table("dim_patients").select("patient_key")
    counted = reduce(lambda left, right: left.join(right, "patient_key", "left"), [ids, *found], people)
    return counted.select(
        "patient_key", "merged_ids", *[F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in PATIENT_FACTS.values()]
    )
