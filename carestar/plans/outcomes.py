"""Care outcomes and facility costs over the star.

* Inpatient readmissions: stays followed by another inpatient stay of the same
  patient within 30 days of discharge, per provider and payer of the first stay.
* Hypertension control: of the diagnosed cohort, the patients whose latest
  blood-pressure readings after treatment started are below 140/90.
* Follow-up gaps: diagnosed patients without a blood-pressure reading in the
  year after diagnosis, a care-gap worklist summed per age band and gender.
* Therapy gaps: a patient's drug prescribed again more than 30 days after the
  previous prescription ended.
* Procedure cost per facility: procedures linked through their encounter to
  the organization that performed them.

None of these sorts a patient's whole history inside one task: the next stay
is looked for among those of the same weeks, the latest reading from a map-side
maximum, and procedures are reduced per encounter before they meet the
encounter table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carestar.functions.parsing import (
    WIDE_MONEY,
    blank_to_null,
    cents,
    md5_key,
    parse_amount,
    parse_date,
    rounded_quotient,
)
from carestar.plans.marts import (
    ELEVATED_BP_THRESHOLDS,
    first_hypertension_diagnosis,
    first_prescription_after_diagnosis,
)

INPATIENT = "inpatient"
# Days after discharge within which a new inpatient stay counts as a readmission.
READMISSION_DAYS = 30
SYSTOLIC, DIASTOLIC = "8480-6", "8462-4"
UNLINKED = "Unlinked"


# ---------------------------------------------------------------- readmissions


def inpatient_stays(encounters: DataFrame) -> DataFrame:
    """Inpatient encounters (class compared trimmed and case-blind) of known
    patients with a start time, with their discharge time.

    Discharge is the end time, or the start when the end is missing or
    earlier than the start.
    """
    start, end = F.col("encounter_start_timestamp"), F.col("encounter_end_timestamp")
    return encounters.where(
        (F.lower(F.trim("encounter_class")) == F.lit(INPATIENT))
        & F.col("patient_key").isNotNull()
        & start.isNotNull()
    ).select(
        "encounter_key",
        "patient_key",
        "provider_key",
        "payer_key",
        start.alias("admitted"),
        F.when(end >= start, end).otherwise(start).alias("discharged"),
    )


def stays_with_next_admission(encounters: DataFrame, days: int = READMISSION_DAYS) -> DataFrame:
    """Every inpatient stay with the patient's next one after it (its key and admission), if that
    began between the discharge and ``days`` days later, and a ``readmitted`` flag.

    A stay that began before the discharge overlaps the first and is passed over: the one after it may
    still be a readmission.  Stays meet by patient and period of ``days`` days, so a patient with very many
    stays is spread over many groups.
    """
    stays = inpatient_stays(encounters)
    day = lambda time: F.floor(F.datediff(F.to_date(time), F.lit("1970-01-01").cast("date")) / days)
    leaving = stays.select(
        "encounter_key", "patient_key", "admitted", "discharged",
        F.explode(F.array(day("discharged"), day("discharged") + 1)).alias("period"),
    )
    coming = stays.select(
        "patient_key", day("admitted").alias("period"),
        F.struct(F.col("admitted").alias("at"), F.col("encounter_key").alias("key")).alias("next"),
    )
    window_end = F.col("discharged") + F.expr(f"INTERVAL {int(days)} DAYS")
    following = (
        leaving.join(coming, ["patient_key", "period"])
        .where(F.col("next.at").between(F.col("discharged"), window_end))
        .where(F.col("next") > F.struct(F.col("admitted").alias("at"), F.col("encounter_key").alias("key")))
        .groupBy("encounter_key")
        .agg(F.min("next").alias("next"))
    )
    return stays.join(following, "encounter_key", "left").select(
        *stays.columns,
        F.col("next.key").alias("next_encounter_key"),
        F.col("next.at").alias("next_admitted"),
        F.col("next").isNotNull().alias("readmitted"),
    )


def encounter_readmissions(
    providers: DataFrame, payers: DataFrame, encounters: DataFrame, days: int = READMISSION_DAYS
) -> DataFrame:
    """Per provider and payer of the index stay: inpatient stays, stays followed
    by a readmission within ``days`` days, and the readmission rate in percent.

    Keys that match no dimension row keep their row with a NULL name; stays
    without a provider or payer are grouped under a NULL key.
    """
    per_group = (
        stays_with_next_admission(encounters, days)
        .groupBy("provider_key", "payer_key")
        .agg(
            F.count(F.lit(1)).alias("index_stays"),
            F.count_if("readmitted").alias("readmissions_30d"),
        )
        .withColumn("_pct", F.col("readmissions_30d") * 100)
    )
    names_p = providers.select("provider_key", "provider_name")
    names_y = payers.select("payer_key", "payer_name")
    return (
        per_group.join(names_p, "provider_key", "left")
        .join(names_y, "payer_key", "left")
        .select(
            "provider_key",
            "provider_name",
            "payer_key",
            "payer_name",
            F.col("index_stays").cast("bigint"),
            F.col("readmissions_30d").cast("bigint"),
            rounded_quotient("_pct", "index_stays").alias("readmission_rate_pct"),
        )
    )


def readmission_reasons(
    encounters: DataFrame, diagnoses: DataFrame, days: int = READMISSION_DAYS
) -> DataFrame:
    """Per condition code recorded at readmitting stays: the readmissions that
    carry it and their patients.

    A readmitting stay is the next inpatient stay that followed a discharge
    within ``days`` days; it counts once, also if it followed two overlapping stays.  ``diagnoses`` must carry hashed encounter links
    (``conform_keys=True``) so they join to the encounter key.  A code counts
    once per readmission however often it was recorded there; readmissions
    without a recorded diagnosis are reported under a NULL code.
    """
    readmitting = (
        stays_with_next_admission(encounters, days)
        .where("readmitted")
        .select(F.col("next_encounter_key").alias("encounter_key"), "patient_key")
        .distinct()
    )
    codes = diagnoses.where(F.col("encounter_key").isNotNull()).select(
        "encounter_key", "condition_code"
    ).distinct()
    per_code = (
        readmitting.join(codes, "encounter_key", "left")
        .groupBy("condition_code")
        .agg(
            F.count(F.lit(1)).alias("readmissions"),
            F.count_distinct("patient_key").alias("patients"),
        )
    )
    return per_code.select(
        "condition_code",
        F.col("readmissions").cast("bigint"),
        F.col("patients").cast("bigint"),
    )


# ---------------------------------------------------------------- hypertension control


def latest_bp_readings(labs: DataFrame) -> DataFrame:
    """Per patient, the latest systolic and the latest diastolic reading.

    Latest is by reading time, ties broken by the higher value (the maximum
    of the pair); readings without a time or a numeric value are ignored.
    The maximum is reduced map-side, so a patient with a large share of all
    readings costs one partial row per task.
    """
    bp = labs.where(
        F.col("loinc_code").isin(SYSTOLIC, DIASTOLIC)
        & F.col("patient_key").isNotNull()
        & F.col("text_date").isNotNull()
        & F.col("numeric_value").isNotNull()
    )
    latest = bp.groupBy("patient_key", "loinc_code").agg(
        F.max(F.struct("text_date", "numeric_value")).alias("_last")
    )
    return latest.groupBy("patient_key").agg(
        F.max(F.when(F.col("loinc_code") == SYSTOLIC, F.col("_last.text_date"))).alias(
            "systolic_time"
        ),
        F.max(F.when(F.col("loinc_code") == SYSTOLIC, F.col("_last.numeric_value"))).alias(
            "systolic"
        ),
        F.max(F.when(F.col("loinc_code") == DIASTOLIC, F.col("_last.text_date"))).alias(
            "diastolic_time"
        ),
        F.max(F.when(F.col("loinc_code") == DIASTOLIC, F.col("_last.numeric_value"))).alias(
            "diastolic"
        ),
    )


def hypertension_control_status(
    patients: DataFrame, diagnoses: DataFrame, labs: DataFrame, prescriptions: DataFrame
) -> DataFrame:
    """Per diagnosed patient of the dimension: diagnosis and first treatment date,
    the latest systolic and diastolic reading on or after the treatment day,
    and whether both are below the elevated thresholds (140 and 90).

    The latest reading overall is taken first and the treatment bound tested
    after the join: when the latest reading is before treatment started, no
    reading after it exists.  ``controlled`` is NULL for patients without
    treatment or without both kinds of reading since.
    """
    anchors = first_hypertension_diagnosis(diagnoses)
    rx = first_prescription_after_diagnosis(anchors, prescriptions)
    latest = latest_bp_readings(labs)
    cohort = (
        anchors.join(patients.select("patient_key"), "patient_key", "left_semi")
        .join(rx, "patient_key", "left")
        .join(latest, "patient_key", "left")
    )

    def after(time):
        return F.col("rx_date").isNotNull() & (F.to_date(time) >= F.col("rx_date"))

    systolic = F.when(after("systolic_time"), F.col("systolic"))
    diastolic = F.when(after("diastolic_time"), F.col("diastolic"))
    followed = systolic.isNotNull() & diastolic.isNotNull()
    controlled = (systolic < F.lit(ELEVATED_BP_THRESHOLDS[SYSTOLIC])) & (
        diastolic < F.lit(ELEVATED_BP_THRESHOLDS[DIASTOLIC])
    )
    return cohort.select(
        "patient_key",
        "diagnosis_date",
        "rx_date",
        systolic.alias("latest_systolic"),
        diastolic.alias("latest_diastolic"),
        F.when(followed, controlled).alias("controlled"),
    )


def hypertension_control_rate(
    patients: DataFrame, diagnoses: DataFrame, labs: DataFrame, prescriptions: DataFrame
) -> DataFrame:
    """Per year of first hypertension diagnosis: cohort patients, treated
    patients, patients with both readings since treatment, controlled patients
    and the control rate in percent of those followed up."""
    status = hypertension_control_status(patients, diagnoses, labs, prescriptions)
    per_year = status.groupBy(F.year("diagnosis_date").alias("diagnosis_year")).agg(
        F.count(F.lit(1)).alias("cohort_patients"),
        F.count("rx_date").alias("treated_patients"),
        F.count("controlled").alias("followed_up_patients"),
        F.count_if("controlled").alias("controlled_patients"),
    )
    return per_year.select(
        "diagnosis_year",
        F.col("cohort_patients").cast("bigint"),
        F.col("treated_patients").cast("bigint"),
        F.col("followed_up_patients").cast("bigint"),
        F.col("controlled_patients").cast("bigint"),
        (F.col("controlled_patients") * 100).alias("_pct"),
    ).select(
        "diagnosis_year",
        "cohort_patients",
        "treated_patients",
        "followed_up_patients",
        "controlled_patients",
        rounded_quotient("_pct", "followed_up_patients").alias("control_rate_pct"),
    )


# ---------------------------------------------------------------- follow-up gaps

# Days after the diagnosis day within which a blood-pressure reading counts as follow-up.
FOLLOWUP_DAYS = 365


def followup_gap_worklist(
    patients: DataFrame, diagnoses: DataFrame, labs: DataFrame, days: int = FOLLOWUP_DAYS
) -> DataFrame:
    """Per diagnosed patient of the dimension: the first blood-pressure reading
    day after the diagnosis day and whether follow-up is missing (no reading
    on the ``days`` days after it).

    Readings are first reduced to distinct (patient, reading day) pairs, so a
    patient contributes at most one row per calendar day whatever the number
    of readings; the join to the one-row-per-patient cohort is then bounded
    per patient by the time span, not by the data size.
    """
    anchors = first_hypertension_diagnosis(diagnoses).join(
        patients.select("patient_key", "gender", F.col("current_or_death_age").alias("age")),
        "patient_key",
    )
    reading_days = (
        labs.where(
            F.col("loinc_code").isin(SYSTOLIC, DIASTOLIC)
            & F.col("patient_key").isNotNull()
            & F.col("text_date").isNotNull()
        )
        .select("patient_key", F.to_date("text_date").alias("reading_day"))
        .distinct()
    )
    first_after = (
        reading_days.join(anchors.select("patient_key", "diagnosis_date"), "patient_key")
        .where(F.col("reading_day") > F.col("diagnosis_date"))
        .groupBy("patient_key")
        .agg(F.min("reading_day").alias("first_followup_day"))
    )
    window_end = F.date_add("diagnosis_date", int(days))
    return anchors.join(first_after, "patient_key", "left").select(
        "patient_key",
        "gender",
        "age",
        "diagnosis_date",
        "first_followup_day",
        F.coalesce(F.col("first_followup_day") > window_end, F.lit(True)).alias("followup_gap"),
    )


def hypertension_followup_gaps(
    patients: DataFrame, diagnoses: DataFrame, labs: DataFrame, days: int = FOLLOWUP_DAYS
) -> DataFrame:
    """Per ten-year age band and gender: diagnosed patients, patients with a
    blood-pressure reading in the ``days`` days after diagnosis, patients
    without one, and that gap as a percentage of the band."""
    worklist = followup_gap_worklist(patients, diagnoses, labs, days)
    grouped = worklist.groupBy(
        (F.floor(F.col("age") / 10) * 10).cast("int").alias("age_band"), "gender"
    ).agg(
        F.count(F.lit(1)).alias("cohort_patients"),
        F.count_if(~F.col("followup_gap")).alias("followed_up_patients"),
        F.count_if("followup_gap").alias("gap_patients"),
    )
    return grouped.select(
        "age_band",
        "gender",
        F.col("cohort_patients").cast("bigint"),
        F.col("followed_up_patients").cast("bigint"),
        F.col("gap_patients").cast("bigint"),
        (F.col("gap_patients") * 100).alias("_pct"),
    ).select(
        "age_band",
        "gender",
        "cohort_patients",
        "followed_up_patients",
        "gap_patients",
        rounded_quotient("_pct", "cohort_patients").alias("gap_pct"),
    )


# ---------------------------------------------------------------- therapy gaps

# Days without an active prescription after which a repeat counts as a gap.
THERAPY_GAP_DAYS = 30


def medication_therapy_gaps(prescriptions: DataFrame, days: int = THERAPY_GAP_DAYS) -> DataFrame:
    """Per patient and drug name, every gap of more than ``days`` days without a
    running prescription before the next one starts.

    ``previous_end`` is the latest end of all prescriptions that started before,
    so a long one covers the time between shorter ones, and one without an end
    covers everything after it.  Prescriptions are first reduced to one row per
    start day, so a course has at most one row per calendar day to put in order.
    """
    courses = ["patient_key", "medication_name"]
    per_day = (
        prescriptions.where(
            F.col("patient_key").isNotNull()
            & F.col("medication_name").isNotNull()
            & F.col("prescription_start_date").isNotNull()
        )
        .groupBy(*courses, F.col("prescription_start_date").alias("next_start"))
        .agg(
            F.max("prescription_end_date").alias("ended"),
            F.bool_or(F.col("prescription_end_date").isNull()).alias("open"),
        )
    )
    earlier = (
        Window.partitionBy(*courses).orderBy("next_start").rowsBetween(Window.unboundedPreceding, -1)
    )
    covered = per_day.select(
        *courses,
        F.max("ended").over(earlier).alias("previous_end"),
        "next_start",
        F.bool_or("open").over(earlier).alias("_open"),
    )
    gap = F.datediff("next_start", "previous_end")
    return covered.where(~F.col("_open") & (gap > F.lit(int(days)))).select(
        *courses, "previous_end", "next_start", gap.alias("gap_days")
    )


# ---------------------------------------------------------------- procedure cost


def procedure_rows(raw: DataFrame) -> DataFrame:
    """Typed procedure rows: hashed patient, raw encounter id (blank as NULL),
    date and base cost."""
    return raw.select(
        md5_key("patient").alias("patient_key"),
        blank_to_null("encounter").alias("encounter_id"),
        F.col("code").alias("procedure_code"),
        parse_date("date").alias("procedure_date"),
        parse_amount("base_cost").alias("base_cost"),
    )


def procedure_cost_by_organization(
    organizations: DataFrame, encounter_sites: DataFrame, procedures: DataFrame
) -> DataFrame:
    """Per facility: procedures, distinct patients, total and mean base cost.

    ``encounter_sites`` maps each encounter id (``id``) to its ``organization``
    id, one row per id.  Procedures are first reduced per (encounter, patient),
    so a long stay with very many procedures is one row by the time it meets
    the encounter table.  Every organization appears (idle ones with 0
    procedures); procedures whose encounter is blank or unknown are reported
    on one row with a NULL key named ``Unlinked``, and facilities named by
    encounters but missing from the organization table keep a NULL name.
    """
    per_encounter = (
        procedures.groupBy("encounter_id", "patient_key").agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum("base_cost").alias("_cost"),
            F.count("base_cost").alias("_costed"),
        )
    )
    sites = encounter_sites.select(
        F.col("id").alias("encounter_id"), md5_key("organization").alias("organization_key")
    )
    per_org = (
        per_encounter.join(sites, "encounter_id", "left")
        .groupBy("organization_key")
        .agg(
            F.sum("_n").alias("procedures"),
            F.count_distinct("patient_key").alias("patients"),
            F.sum("_cost").alias("total_base_cost"),
            F.sum("_costed").alias("_costed"),
        )
    )
    orgs = organizations.select("organization_key", "organization_name")
    joined = orgs.join(per_org, "organization_key", "full")
    unlinked = F.col("organization_key").isNull()
    return joined.select(
        "organization_key",
        F.when(unlinked, F.lit(UNLINKED)).otherwise(F.col("organization_name")).alias(
            "organization_name"
        ),
        F.coalesce("procedures", F.lit(0)).cast("bigint").alias("procedures"),
        F.coalesce("patients", F.lit(0)).cast("bigint").alias("patients"),
        F.coalesce("total_base_cost", F.lit(0)).cast(WIDE_MONEY).alias("total_base_cost"),
        cents("total_base_cost").alias("_cents"),
        (F.col("_costed") * 100).alias("_costed_x100"),
    ).select(
        "organization_key",
        "organization_name",
        "procedures",
        "patients",
        "total_base_cost",
        rounded_quotient("_cents", "_costed_x100").alias("avg_base_cost"),
    )
