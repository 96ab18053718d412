"""The four reporting marts, over typed star DataFrames.

Each mart is a function from star tables to a DataFrame.  Aggregates run
before joins wherever the dimension key is unique, so facts are reduced
map-side and never fan out over a small dimension.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestar.functions.parsing import WIDE_MONEY, cents, duration_micros, rounded_quotient
from carestar.operators.milestones import (
    first_event_after_anchor,
    first_event_before_anchor,
    first_event_per_entity,
)

# Condition codes of the hypertension cohort (essential hypertension, hypertensive disorder).
HYPERTENSION_CODES = ("59621000", "38341003")
# Elevated blood pressure: LOINC code and its minimum value (systolic >= 140, diastolic >= 90).
ELEVATED_BP_THRESHOLDS = {"8480-6": 140, "8462-4": 90}

HIGH_RISK = "HIGH RISK: Adverse Drug Event Flag"
LOW_RISK = "LOW RISK: Standard Prescription"
NO_ALLERGY = "No Documented Allergy"
UNASSIGNED = "Unassigned"
# From so many distinct prescriptions on, a patient's are dealt to several tasks.
PATIENT_ROWS_PER_TASK = 100_000

# Patient-dimension columns the cohort and alert marts show.
MART_PATIENT_COLUMNS = ("patient_key", "first_name", "last_name", "current_or_death_age", "gender")
# Encounter-fact columns the visit measures read (provider mart, class throughput).
ENCOUNTER_MEASURE_COLUMNS = (
    "encounter_key", "patient_key", "provider_key", "encounter_class",
    "encounter_start_timestamp", "encounter_end_timestamp", "total_claim_cost",
)
# Encounter-fact columns the payer mart reads.
PAYER_MART_COLUMNS = (
    "encounter_key", "payer_key", "total_claim_cost", "insurance_covered_amount",
    "patient_out_of_pocket_cost",
)


# ---------------------------------------------------------------- filters


def code_set_filter(events: DataFrame, code_col: str, codes: Sequence[str]) -> DataFrame:
    """Events whose code is exactly one of ``codes`` (no trimming)."""
    return events.where(F.col(code_col).isin(list(codes)))


def coded_threshold_filter(
    readings: DataFrame, code_col: str, value_col: str, thresholds: dict[str, float]
) -> DataFrame:
    """Readings at or above their code's threshold; a NULL value never passes.

    The plain code-list test is stated separately so that it reaches the
    Parquet scan as a pushed filter; the per-code thresholds apply after.
    """
    readings = readings.where(F.col(code_col).isin(list(thresholds)))
    cond = None
    for code, minimum in thresholds.items():
        term = (F.col(code_col) == code) & (F.col(value_col) >= F.lit(minimum))
        cond = term if cond is None else cond | term
    return readings.where(cond)


def elevated_bp_readings(labs: DataFrame) -> DataFrame:
    """Blood-pressure readings at or above the hypertension threshold of their kind."""
    return coded_threshold_filter(
        labs, "loinc_code", "numeric_value", ELEVATED_BP_THRESHOLDS
    ).select("patient_key", "loinc_code", "numeric_value", "text_date")


def first_hypertension_diagnosis(
    diagnoses: DataFrame, codes: Sequence[str] = HYPERTENSION_CODES
) -> DataFrame:
    """Earliest hypertension onset date per patient: the cohort's anchor."""
    return first_event_per_entity(
        code_set_filter(diagnoses, "condition_code", codes),
        "patient_key",
        "diagnosis_onset_date",
        "diagnosis_date",
    )


def first_elevated_reading_before_diagnosis(
    anchors: DataFrame, labs: DataFrame, same_day: bool = False
) -> DataFrame:
    """Earliest elevated reading at or before the diagnosis date's midnight.

    With ``same_day=True`` a reading any time on the diagnosis day counts.
    """
    bound = (
        F.to_date("elevated_bp_date") <= F.col("diagnosis_date")
        if same_day
        else F.col("elevated_bp_date") <= F.col("diagnosis_date").cast("timestamp_ntz")
    )
    return first_event_before_anchor(
        elevated_bp_readings(labs),
        anchors,
        "patient_key",
        "text_date",
        "diagnosis_date",
        "elevated_bp_date",
        bound,
    )


def first_prescription_after_diagnosis(anchors: DataFrame, prescriptions: DataFrame) -> DataFrame:
    """First prescription start (any drug) on or after the diagnosis date."""
    return first_event_after_anchor(
        prescriptions, anchors, "patient_key", "prescription_start_date", "diagnosis_date", "rx_date"
    )


# ---------------------------------------------------------------- M1


def hypertension_cohort_progression(
    patients: DataFrame,
    diagnoses: DataFrame,
    labs: DataFrame,
    prescriptions: DataFrame,
    same_day: bool = False,
) -> DataFrame:
    """Days from the first high reading to diagnosis to the first prescription.

    One row per diagnosed patient present in the patient dimension; one whose
    onset dates are all missing has no diagnosis date and no milestones.  A reading
    taken later on the diagnosis day does not count unless ``same_day``.  A
    missing reading or prescription leaves its date and gap NULL; ``age`` is
    the age stored in the dimension.
    """
    anchors = (
        code_set_filter(diagnoses, "condition_code", HYPERTENSION_CODES)
        .groupBy("patient_key")
        .agg(F.min("diagnosis_onset_date").alias("diagnosis_date"))
    )
    elevated = first_elevated_reading_before_diagnosis(anchors, labs, same_day)
    rx = first_prescription_after_diagnosis(anchors, prescriptions)
    people = patients.select(
        "patient_key",
        "first_name",
        "last_name",
        F.col("current_or_death_age").alias("age"),
        "gender",
    )
    return (
        anchors.join(people, "patient_key")
        .join(elevated, "patient_key", "left")
        .join(rx, "patient_key", "left")
        .select(
            "patient_key",
            "first_name",
            "last_name",
            "age",
            "gender",
            "elevated_bp_date",
            "diagnosis_date",
            "rx_date",
            F.datediff("diagnosis_date", F.to_date("elevated_bp_date")).alias("days_to_diagnosis"),
            F.datediff("rx_date", "diagnosis_date").alias("days_to_prescription"),
        )
    )


# ---------------------------------------------------------------- M2


def medication_allergy_safety_alerts(
    patients: DataFrame, prescriptions: DataFrame, allergies: DataFrame, rows_per_task: int = PATIENT_ROWS_PER_TASK
) -> DataFrame:
    """Every prescription of a known patient paired with each of their allergies.

    Drug, allergen and dates are ignored: any recorded allergy description
    (``''`` included) flags every prescription of the patient as high risk; a
    NULL description, or no allergy at all, reads as low risk.  Both inputs are
    made distinct on the projected columns before the fan-out join, so the
    join emits each output row once and no final de-duplication is needed.

    The prescriptions of a patient with more than ``rows_per_task`` of them are
    dealt to several parts, each of which meets a copy of the patient's allergies,
    so that one patient never fills one task.
    """
    rx = prescriptions.select(
        "patient_key", "medication_name", "prescription_start_date"
    ).where(F.col("patient_key").isNotNull()).distinct()
    people = patients.select(
        "patient_key",
        "first_name",
        "last_name",
        F.col("current_or_death_age").alias("age"),
        "gender",
    )
    allergy = allergies.select("patient_key", "allergy_description").distinct()
    parts = (
        rx.groupBy("patient_key")
        .agg(F.ceil(F.count(F.lit(1)) / rows_per_task).cast("int").alias("parts"))
        .where(F.col("parts") > 1)
    )
    part_count = F.coalesce("parts", F.lit(1))
    dealt = rx.join(parts, "patient_key", "left").withColumn(
        "part", F.pmod(F.xxhash64("medication_name", "prescription_start_date"), part_count).cast("int")
    )
    about = (
        people.join(allergy, "patient_key", "left")
        .join(parts, "patient_key", "left")
        .withColumn("part", F.explode(F.sequence(F.lit(0), part_count - 1)))
        .drop("parts")
    )
    described = F.col("allergy_description").isNotNull()
    return (
        dealt.join(about, ["patient_key", "part"])
        .select(
            "patient_key",
            "first_name",
            "last_name",
            "age",
            "gender",
            F.coalesce("allergy_description", F.lit(NO_ALLERGY)).alias("documented_allergy"),
            F.col("medication_name").alias("prescribed_medication"),
            "prescription_start_date",
            F.when(described, F.lit(HIGH_RISK)).otherwise(F.lit(LOW_RISK)).alias("alert_severity"),
        )
    )


def high_risk_alert_counts(
    patients: DataFrame, prescriptions: DataFrame, allergies: DataFrame
) -> DataFrame:
    """The number of high-risk rows of :func:`medication_allergy_safety_alerts`
    and of patients with one, without building the pairs.

    A known patient's high-risk rows are every distinct (drug name, start day)
    prescription paired with every distinct non-null allergy description, so
    their number is the product of two per-patient counts.  Each count is a
    grouped aggregate (map-side partial), so a patient with very many
    prescriptions or allergies costs one row per task; the alert mart itself
    grows with that product.  One row: ``high_risk_alerts, patients_with_high_risk``.
    """
    rx = (
        prescriptions.groupBy("patient_key", "medication_name", "prescription_start_date")
        .agg(F.lit(1).alias("_one"))
        .groupBy("patient_key")
        .agg(F.count(F.lit(1)).alias("_rx"))
    )
    described = (
        allergies.where(F.col("allergy_description").isNotNull())
        .groupBy("patient_key", "allergy_description")
        .agg(F.lit(1).alias("_one"))
        .groupBy("patient_key")
        .agg(F.count(F.lit(1)).alias("_allergies"))
    )
    known = patients.select("patient_key").where(F.col("patient_key").isNotNull())
    per_patient = rx.join(described, "patient_key").join(known, "patient_key", "left_semi")
    return per_patient.agg(
        F.coalesce(F.sum(F.col("_rx") * F.col("_allergies")), F.lit(0))
        .cast("bigint")
        .alias("high_risk_alerts"),
        F.count(F.lit(1)).cast("bigint").alias("patients_with_high_risk"),
    )


# ---------------------------------------------------------------- M3


def encounter_sums() -> list[Column]:
    """Visits, exact visit time and revenue as aggregates that can be added up over batches."""
    micros = duration_micros("encounter_start_timestamp", "encounter_end_timestamp")
    return [
        F.count("encounter_key").alias("total_encounters"),
        F.sum(micros.cast("decimal(38,0)")).alias("_micros"),
        (F.count(micros).cast("decimal(20,0)") * F.lit(60_000_000)).alias("_micros_per_minute"),
        F.sum("total_claim_cost").alias("_revenue"),
    ]


def measures_from_sums(sums: DataFrame, *keys: str) -> DataFrame:
    """Finish the measures of :func:`encounter_measures`; ``sums`` also counts the distinct patients."""
    return sums.select(
        *keys,
        "total_encounters",
        "unique_patients_treated",
        rounded_quotient("_micros", "_micros_per_minute").alias("avg_encounter_duration_minutes"),
        F.coalesce(F.col("_revenue"), F.lit(0)).cast(WIDE_MONEY).alias("total_revenue_generated"),
    )


def encounter_measures(encounters: DataFrame, *keys: str) -> DataFrame:
    """Visits, distinct patients, exact mean minutes and billed revenue per group.

    The mean is a ratio of exact integers (microseconds over visits with both
    timestamps), rounded half away from zero; Spark's decimal ``avg`` would
    round to six places first.
    """
    patients = F.count_distinct("patient_key").alias("unique_patients_treated")
    return measures_from_sums(encounters.groupBy(*keys).agg(patients, *encounter_sums()), *keys)


def provider_utilization_performance(providers: DataFrame, encounters: DataFrame) -> DataFrame:
    """Per provider and raw encounter class: visits, patients, minutes, revenue.

    Groups use the raw class (NULL, ``''`` and case variants apart) and show
    NULL as ``Unassigned``.  Encounters are aggregated before the join to the
    (unique-keyed) provider dimension; an idle provider gets one row
    ``Unassigned, 0, 0, NULL, 0.00``.  Encounters of unknown providers are
    dropped by the join.
    """
    measures = encounter_measures(
        encounters.where(F.col("provider_key").isNotNull()), "provider_key", "encounter_class"
    )
    return provider_utilization_from_measures(providers, measures)


def provider_utilization_from_measures(providers: DataFrame, measures: DataFrame) -> DataFrame:
    """Finish the provider mart from the measures of each provider and encounter class."""
    return (
        providers.select("provider_key", "provider_name", "specialty")
        .join(measures, "provider_key", "left")
        .select(
            "provider_key",
            "provider_name",
            "specialty",
            F.coalesce("encounter_class", F.lit(UNASSIGNED)).alias("encounter_class"),
            F.coalesce("total_encounters", F.lit(0)).cast("bigint").alias("total_encounters"),
            F.coalesce("unique_patients_treated", F.lit(0))
            .cast("bigint")
            .alias("unique_patients_treated"),
            "avg_encounter_duration_minutes",
            F.coalesce("total_revenue_generated", F.lit(0))
            .cast(WIDE_MONEY)
            .alias("total_revenue_generated"),
        )
    )


# ---------------------------------------------------------------- M4


def payer_measures(encounters: DataFrame) -> DataFrame:
    """Claim sums per payer key, kept as exact partial aggregates.

    Besides the published sums it keeps the count of non-null out-of-pocket
    values, so that the mart can be refreshed by adding the measures of a new
    batch to the stored ones.
    """
    return (
        encounters.where(F.col("payer_key").isNotNull())
        .groupBy("payer_key")
        .agg(
            F.count("encounter_key").alias("total_claims"),
            F.sum("total_claim_cost").alias("gross_billed_amount"),
            F.sum("insurance_covered_amount").alias("total_insurance_payout"),
            F.sum("patient_out_of_pocket_cost").alias("total_patient_out_of_pocket"),
            F.count("patient_out_of_pocket_cost").alias("out_of_pocket_visits"),
        )
    )


def payer_leakage_from_measures(payers: DataFrame, measures: DataFrame) -> DataFrame:
    """Finish the payer mart from per-payer measures (see :func:`payer_measures`)."""
    m = measures.select(
        "payer_key",
        "total_claims",
        "gross_billed_amount",
        "total_insurance_payout",
        "total_patient_out_of_pocket",
        "out_of_pocket_visits",
        (cents("total_insurance_payout") * 100).alias("_payout_pct"),
        cents("gross_billed_amount").alias("_billed"),
        cents("total_patient_out_of_pocket").alias("_oop"),
        (F.col("out_of_pocket_visits") * 100).alias("_oop_visits"),
    )
    return (
        payers.select("payer_key", "payer_name")
        .join(m, "payer_key", "left")
        .select(
            "payer_key",
            "payer_name",
            F.coalesce("total_claims", F.lit(0)).cast("bigint").alias("total_claims"),
            F.col("gross_billed_amount").cast(WIDE_MONEY).alias("gross_billed_amount"),
            F.col("total_insurance_payout").cast(WIDE_MONEY).alias("total_insurance_payout"),
            F.col("total_patient_out_of_pocket")
            .cast(WIDE_MONEY)
            .alias("total_patient_out_of_pocket"),
            rounded_quotient("_payout_pct", "_billed").alias("insurance_coverage_pct"),
            rounded_quotient("_oop", "_oop_visits").alias("avg_patient_out_of_pocket_per_visit"),
        )
    )


def payer_claim_leakage(payers: DataFrame, encounters: DataFrame) -> DataFrame:
    """Per payer: claims, billed, paid, left to patients, coverage % and mean out-of-pocket.

    A claim is an encounter with a known payer.  Sums skip NULLs and are NULL
    when nothing remains; an idle payer has 0 claims and NULL amounts.  Missing
    coverage makes out-of-pocket NULL, so billed need not equal payout plus
    out-of-pocket.
    """
    return payer_leakage_from_measures(payers, payer_measures(encounters))
