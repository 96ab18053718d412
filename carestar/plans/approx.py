"""Approximate dashboards: sketches instead of exact distinct counts and sorts.

HyperLogLog sketches and ``percentile_approx`` (Greenwald-Khanna summaries) keep a
state of bounded size per group that merges map-side, so their cost does not grow
with the number of distinct values.  The sketches per group start with a few bytes and grow
with the group, and tasks with many groups sort them instead of holding all at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestar.functions.parsing import duration_micros

# Relative standard deviation of the distinct-count sketches per column.
DISTINCT_RSD = 0.01
# Sketches per group have up to 2**14 registers, for a relative standard deviation of 0.8%.
SKETCH_BITS = 14
# Percentile summary accuracy: rank error at most 1/ACCURACY of the rows.
QUANTILE_ACCURACY = 10_000


def estimated_distinct(column: str) -> Column:
    """Estimated number of distinct non-null values per group, 0 without any."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(column, SKETCH_BITS)), F.lit(0)).cast("double")


def approx_unique_patients_per_provider(encounters: DataFrame) -> DataFrame:
    """Exact visits and estimated distinct patients per provider key."""
    return (
        encounters.where(F.col("provider_key").isNotNull())
        .groupBy("provider_key")
        .agg(
            F.count(F.lit(1)).alias("encounters"),
            estimated_distinct("patient_key").alias("patients_estimate"),
        )
    )


def approx_visit_duration_quantiles(encounters: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile visit minutes per raw class."""
    minutes = duration_micros("encounter_start_timestamp", "encounter_end_timestamp") / 60_000_000
    timed = encounters.select("encounter_class", minutes.cast("double").alias("_m")).where(
        F.col("_m").isNotNull()
    )
    q = F.percentile_approx("_m", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return timed.groupBy("encounter_class").agg(
        F.count(F.lit(1)).alias("visits"), q.alias("_q")
    ).select(
        "encounter_class",
        "visits",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def approx_bp_value_quantiles(labs: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile blood-pressure values per code and year."""
    bp = labs.where(
        F.col("loinc_code").isin("8480-6", "8462-4")
        & F.col("numeric_value").isNotNull()
        & F.col("text_date").isNotNull()
    )
    q = F.percentile_approx(F.col("numeric_value").cast("double"), [0.5, 0.9], QUANTILE_ACCURACY)
    return bp.groupBy("loinc_code", F.year("text_date").alias("year")).agg(
        F.count(F.lit(1)).alias("readings"), q.alias("_q")
    ).select("loinc_code", "year", "readings", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_distinct_patients_per_condition(diagnoses: DataFrame) -> DataFrame:
    """Exact diagnosis rows and estimated distinct patients per raw condition code."""
    return diagnoses.groupBy("condition_code").agg(
        F.count(F.lit(1)).alias("diagnoses"),
        estimated_distinct("patient_key").alias("patients_estimate"),
    )
