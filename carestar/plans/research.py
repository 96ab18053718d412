"""A release of patients and their diagnoses for research, without identifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Fewest patients that may share a released group, or carry a released condition code.
SMALLEST_GROUP = 5


def deidentified_patients(patients: DataFrame, diagnoses: DataFrame, smallest: int = SMALLEST_GROUP) -> DataFrame:
    """``research_id, age_band, gender, state, condition_codes`` of patients who are hidden among others.

    Patients alike in ten-year age band (90 and above is one), gender and state form a group; NULL is a value like
    any other.  Those in groups of fewer than ``smallest`` lose their state, and whoever is in such a group even
    then is left out.  A code is listed only if ``smallest`` remaining patients carry it.

    ``research_id`` is random, so store the result once.  Its rows come in the order of the patients' keys: sort the
    stored rows by ``research_id`` before anybody sees them.
    """
    age = F.floor(F.col("current_or_death_age") / 10) * 10
    people = patients.select(
        "patient_key", F.least(age, F.when(age.isNotNull(), 90)).cast("int").alias("age_band"), "gender", "state"
    )
    groups = people.groupBy("age_band", "gender", "state").agg(F.count(F.lit(1)).alias("patients"))
    groups = groups.withColumn("released_state", F.when(F.col("patients") >= smallest, F.col("state")))
    # The table of groups is small: one row per age band, gender and state.
    released = groups.groupBy("age_band", "gender", "released_state").agg(
        F.sum("patients").alias("patients"), F.collect_list(F.struct("state")).alias("states")
    )
    released = released.where(F.col("patients") >= smallest).select(
        F.col("age_band").alias("_age"), F.col("gender").alias("_gender"), "released_state", F.explode("states").alias("_of")
    )
    kept = people.join(
        released,
        F.col("age_band").eqNullSafe(F.col("_age"))
        & F.col("gender").eqNullSafe(F.col("_gender"))
        & F.col("state").eqNullSafe(F.col("_of.state")),
    ).select("patient_key", "age_band", "gender", F.col("released_state").alias("state"))

    carried = (
        diagnoses.where("patient_key is not null and condition_code is not null")
        .select("patient_key", "condition_code")
        .distinct()
        .join(kept.select("patient_key"), "patient_key", "left_semi")
    )
    common = carried.groupBy("condition_code").count().where(F.col("count") >= smallest).select("condition_code")
    codes = (
        carried.join(common, "condition_code", "left_semi")
        .groupBy("patient_key")
        .agg(F.array_sort(F.collect_list("condition_code")).alias("condition_codes"))
    )
    return kept.join(codes, "patient_key", "left").select(
        F.expr("uuid()").alias("research_id"),
        "age_band",
        "gender",
        "state",
        F.coalesce("condition_codes", F.array().cast("array<string>")).alias("condition_codes"),
    )
