"""Reports built on the star: dashboards, pathway summaries and fact profiles.

All are aggregates over typed star DataFrames.  Where a per-group result must
be combined with a grand total, the total comes from a window over the small
per-group table (never from a cross join with the facts).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carestar.functions.parsing import (
    WIDE_MONEY,
    cents,
    duration_micros,
    md5_key,
    parse_amount,
    parse_date,
    parse_event_time,
    parse_timestamp,
    rounded_quotient,
)
from carestar.operators.allergens import screen
from carestar.plans.marts import encounter_measures

# The six canonical encounter classes.
CANONICAL_CLASSES = ("wellness", "ambulatory", "outpatient", "inpatient", "emergency", "urgentcare")


def provider_linkage_profile(providers: DataFrame, encounters: DataFrame) -> DataFrame:
    """Per specialty: providers, idle providers, encounters and share of all linked ones.

    Encounters are counted per provider key first (map-side partial counts),
    so the join to the provider dimension sees one row per busy provider.
    """
    per_provider = (
        encounters.where(F.col("provider_key").isNotNull())
        .groupBy("provider_key")
        .agg(F.count(F.lit(1)).alias("_visits"))
    )
    by_specialty = (
        providers.select("provider_key", "specialty")
        .join(per_provider, "provider_key", "left")
        .groupBy("specialty")
        .agg(
            F.count(F.lit(1)).alias("providers"),
            F.count_if(F.col("_visits").isNull()).alias("idle_providers"),
            F.coalesce(F.sum("_visits"), F.lit(0)).alias("encounters"),
        )
    )
    everything = Window.partitionBy()
    return by_specialty.select(
        "specialty",
        F.col("providers").cast("bigint"),
        F.col("idle_providers").cast("bigint"),
        F.col("encounters").cast("bigint"),
        (F.col("encounters") * 100).alias("_share"),
        F.sum("encounters").over(everything).alias("_linked"),
    ).select(
        "specialty",
        "providers",
        "idle_providers",
        "encounters",
        rounded_quotient("_share", "_linked").alias("encounter_share_pct"),
    )


def encounter_class_throughput(providers: DataFrame, encounters: DataFrame) -> DataFrame:
    """Per raw encounter class, over encounters of known providers: the four
    provider-mart measures computed directly on the class's encounters."""
    known = encounters.join(providers.select("provider_key"), "provider_key", "left_semi")
    return encounter_measures(known, "encounter_class").select(
        F.coalesce("encounter_class", F.lit("Unassigned")).alias("encounter_class"),
        "total_encounters",
        "unique_patients_treated",
        "avg_encounter_duration_minutes",
        "total_revenue_generated",
    )


def canonical_class(col: str = "encounter_class") -> Column:
    """The encounter class trimmed and lower-cased when it is one of the six
    canonical classes, else ``unknown`` (NULL and blank included)."""
    folded = F.lower(F.trim(F.col(col)))
    return F.when(folded.isin(list(CANONICAL_CLASSES)), folded).otherwise(F.lit("unknown"))


def payer_mix_by_encounter_class(payers: DataFrame, encounters: DataFrame) -> DataFrame:
    """Per canonical encounter class and payer: visits, billed amount and the
    payer's share of the class's visits and billed amount, in percent.

    Encounters are reduced to one row per (class, payer key) first; the class
    totals are then a window over that small table.  Payer keys missing from
    the payer dimension keep their row with a NULL name; encounters without a
    payer form their own row.  Payers without visits in a class have no row.
    """
    per = encounters.groupBy(canonical_class().alias("encounter_class"), "payer_key").agg(
        F.count("encounter_key").alias("visits"),
        F.sum("total_claim_cost").alias("billed_amount"),
    )
    in_class = Window.partitionBy("encounter_class")
    shares = per.select(
        "encounter_class",
        "payer_key",
        "visits",
        "billed_amount",
        (F.col("visits") * 100).alias("_visits_pct"),
        F.sum("visits").over(in_class).alias("_class_visits"),
        (cents("billed_amount") * 100).alias("_billed_pct"),
        cents(F.sum("billed_amount").over(in_class)).alias("_class_billed"),
    )
    return shares.join(payers.select("payer_key", "payer_name"), "payer_key", "left").select(
        "encounter_class",
        "payer_key",
        "payer_name",
        F.col("visits").cast("bigint"),
        F.col("billed_amount").cast(WIDE_MONEY),
        rounded_quotient("_visits_pct", "_class_visits").alias("visit_share_pct"),
        rounded_quotient("_billed_pct", "_class_billed").alias("billed_share_pct"),
    )


def monthly_encounter_trend(encounters: DataFrame) -> DataFrame:
    """Per calendar month of the visit start and canonical class: visits,
    distinct patients, billed and covered amounts and the coverage percentage.

    Visits without a start time are left out.  Coverage is 100 x covered over
    billed (sums skip NULLs), NULL when nothing was billed.
    """
    timed = encounters.where(F.col("encounter_start_timestamp").isNotNull())
    per = timed.groupBy(
        F.trunc(F.to_date("encounter_start_timestamp"), "month").alias("month"),
        canonical_class().alias("encounter_class"),
    ).agg(
        F.count("encounter_key").alias("visits"),
        F.count_distinct("patient_key").alias("patients"),
        F.sum("total_claim_cost").alias("billed_amount"),
        F.sum("insurance_covered_amount").alias("covered_amount"),
    )
    return per.select(
        "month",
        "encounter_class",
        F.col("visits").cast("bigint"),
        F.col("patients").cast("bigint"),
        F.col("billed_amount").cast(WIDE_MONEY),
        F.col("covered_amount").cast(WIDE_MONEY),
        (cents("covered_amount") * 100).alias("_pct"),
        cents("billed_amount").alias("_billed"),
    ).select(
        "month",
        "encounter_class",
        "visits",
        "patients",
        "billed_amount",
        "covered_amount",
        rounded_quotient("_pct", "_billed").alias("coverage_pct"),
    )


def active_drug_allergy_alerts(
    patients: DataFrame, prescriptions: DataFrame, allergies: DataFrame, as_of: dt.date | str
) -> DataFrame:
    """Prescriptions active on ``as_of`` whose drug name contains an allergen the
    patient had recorded by then (bounds inclusive, an open end never expires)."""
    day = F.lit(str(as_of)).cast("date")
    active = (
        prescriptions.where(
            (F.col("prescription_start_date") <= day)
            & (F.col("prescription_end_date").isNull() | (F.col("prescription_end_date") >= day))
        )
        .select("patient_key", "medication_name", "prescription_start_date")
        .distinct()
        .join(patients.select("patient_key"), "patient_key", "left_semi")
    )
    return (
        screen(active, allergies, F.col("allergy_start_date") <= day)
        .select(
            "patient_key",
            F.col("medication_name").alias("prescribed_medication"),
            "prescription_start_date",
            F.col("allergy_description").alias("documented_allergy"),
            "allergen",
        )
        .distinct()
    )


def executive_overview(payer_mart: DataFrame, high_risk: DataFrame) -> DataFrame:
    """One headline row from the payer mart and the safety-alert counts.

    ``high_risk`` is the one-row result of
    :func:`carestar.plans.marts.high_risk_alert_counts`.  The payer side is a
    global aggregate of one row; the two rows are stacked and folded into one,
    so no join is needed.
    """
    money = payer_mart.agg(
        F.sum("total_claims").alias("total_encounters"),
        F.sum("gross_billed_amount").alias("gross_billed_amount"),
        F.sum("total_insurance_payout").alias("_payout"),
    ).select(
        "total_encounters",
        "gross_billed_amount",
        (cents("_payout") * 100).alias("_payout_pct"),
        cents("gross_billed_amount").alias("_billed"),
    )
    high = high_risk
    row = money.unionByName(high, allowMissingColumns=True).agg(
        *[
            F.max(c).alias(c)
            for c in (
                "total_encounters", "gross_billed_amount", "_payout_pct", "_billed",
                "high_risk_alerts", "patients_with_high_risk",
            )
        ]
    )
    return row.select(
        F.coalesce("total_encounters", F.lit(0)).cast("bigint").alias("total_encounters"),
        F.col("gross_billed_amount").cast(WIDE_MONEY).alias("gross_billed_amount"),
        rounded_quotient("_payout_pct", "_billed").alias("insurance_coverage_pct"),
        F.coalesce("high_risk_alerts", F.lit(0)).cast("bigint").alias("high_risk_alerts"),
        F.coalesce("patients_with_high_risk", F.lit(0))
        .cast("bigint")
        .alias("patients_with_high_risk"),
    )


def cohort_progression_matrix(cohort: DataFrame) -> DataFrame:
    """The hypertension pathway per ten-year age band and gender, with exact mean gaps."""
    grouped = cohort.groupBy(
        (F.floor(F.col("age") / 10) * 10).cast("int").alias("age_band"), "gender"
    ).agg(
        F.count(F.lit(1)).alias("patients"),
        F.count("elevated_bp_date").alias("with_reading"),
        F.count("rx_date").alias("with_prescription"),
        F.sum("days_to_diagnosis").alias("_dx_days"),
        F.count("days_to_diagnosis").alias("_dx_n"),
        F.sum("days_to_prescription").alias("_rx_days"),
        F.count("days_to_prescription").alias("_rx_n"),
    )
    return grouped.select(
        "age_band",
        "gender",
        "patients",
        "with_reading",
        "with_prescription",
        rounded_quotient("_dx_days", "_dx_n").alias("avg_days_to_diagnosis"),
        rounded_quotient("_rx_days", "_rx_n").alias("avg_days_to_prescription"),
    )


def prescription_allergy_pairs(prescriptions: DataFrame, allergies: DataFrame) -> DataFrame:
    """Per patient with prescriptions: the size of the prescription-by-allergy fan-out.

    Computed from two per-patient counts, never by materialising the pairs.
    """
    rx = (
        prescriptions.where(F.col("patient_key").isNotNull())
        .groupBy("patient_key")
        .agg(F.count(F.lit(1)).alias("prescriptions"))
    )
    al = (
        allergies.where(F.col("patient_key").isNotNull())
        .groupBy("patient_key")
        .agg(F.count(F.lit(1)).alias("allergies"))
    )
    return rx.join(al, "patient_key", "left").select(
        "patient_key",
        "prescriptions",
        F.coalesce("allergies", F.lit(0)).alias("allergies"),
        F.when(F.col("allergies") > 0, F.col("prescriptions") * F.col("allergies"))
        .otherwise(F.col("prescriptions"))
        .alias("pairs"),
    )


def patient_age_as_of(patients: DataFrame) -> DataFrame:
    """Age in completed years at death or on the dimension's ``as_of`` date."""
    return patients.select(
        "patient_key",
        "birth_date",
        "death_date",
        F.col("death_date").isNotNull().alias("died"),
        F.col("current_or_death_age").alias("age"),
    )


def encounter_duration_minutes(encounters: DataFrame) -> DataFrame:
    """Length of every encounter in exact fractional minutes, four places."""
    micros = duration_micros("encounter_start_timestamp", "encounter_end_timestamp")
    return encounters.select(
        "encounter_key",
        "encounter_class",
        micros.alias("_micros"),
        F.lit(60_000_000).alias("_per_minute"),
    ).select(
        "encounter_key",
        "encounter_class",
        rounded_quotient("_micros", "_per_minute", scale=4, precision=20).alias("duration_minutes"),
    )


def distinct_prescription_events(prescriptions: DataFrame) -> DataFrame:
    """Distinct (patient, drug name, start day) with the number of rows merged."""
    return prescriptions.groupBy(
        "patient_key", "medication_name", "prescription_start_date"
    ).agg(F.count(F.lit(1)).alias("source_rows"))


def encounter_class_label_audit(encounters: DataFrame) -> DataFrame:
    """Raw encounter class spellings, their canonical class and visit counts."""
    grouped = encounters.groupBy(F.col("encounter_class").alias("raw_class")).agg(
        F.count(F.lit(1)).alias("encounters")
    )
    folded = F.lower(F.trim(F.col("raw_class")))
    canonical = F.when(folded.isin(list(CANONICAL_CLASSES)), folded)
    return grouped.select(
        "raw_class",
        canonical.alias("canonical"),
        F.coalesce(F.col("raw_class") == canonical, F.lit(False)).alias("is_canonical"),
        "encounters",
    )


def lab_results_by_code_summary(observations: DataFrame) -> DataFrame:
    """Per raw lab code and unit: readings, numeric and text values, value range, patients."""
    value = parse_amount("value")
    return observations.groupBy("code", "units").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(value).alias("numeric_readings"),
        F.count_if(
            F.col("value").isNotNull() & (F.col("value") != "") & value.isNull()
        ).alias("text_values"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        F.count_distinct("patient").alias("patients"),
    )


def prescription_cost_by_payer(prescriptions: DataFrame, payers: DataFrame) -> DataFrame:
    """Prescriptions and drug cost per payer, matched on the raw payer id.

    Prescriptions with no payer, or a payer id not in the dimension, form one
    extra row with NULL payer id and name.  Prescriptions are reduced to one row per
    payer and patient before the join, so a payer with very many of them does not
    crowd one task.
    """
    ids = payers.select(F.col("payer_id").alias("_pid"))
    per_patient = prescriptions.groupBy("payer_key", "patient_key").agg(
        F.count(F.lit(1)).alias("prescriptions"), F.sum("total_cost").alias("total_cost")
    )
    matched = per_patient.join(ids, per_patient["payer_key"] == ids["_pid"], "left")
    measures = matched.groupBy("_pid").agg(
        F.sum("prescriptions").alias("prescriptions"),
        F.sum("total_cost").alias("total_cost"),
        F.count_distinct("patient_key").alias("patients"),
    )
    spark = payers.sparkSession
    unmatched = spark.createDataFrame([(None, None)], "payer_id string, payer_name string")
    listed = payers.select("payer_id", "payer_name").unionByName(unmatched)
    return listed.join(measures, listed["payer_id"].eqNullSafe(measures["_pid"]), "left").select(
        "payer_id",
        "payer_name",
        F.coalesce("prescriptions", F.lit(0)).cast("bigint").alias("prescriptions"),
        F.col("total_cost").cast(WIDE_MONEY).alias("total_cost"),
        F.coalesce("patients", F.lit(0)).cast("bigint").alias("patients"),
    )


def conform_event_fact_keys(
    events: dict[str, DataFrame], encounters: DataFrame
) -> DataFrame:
    """Event rows with hashed encounter and payer links, and whether the encounter exists.

    ``events`` maps a fact name to its raw export; ``encounters`` is the
    encounter fact.  The existence test is a left join against the distinct
    encounter keys (unique, so rows never multiply).  Events without an encounter
    join on a text that is no key, so that they spread over all tasks.
    """
    date_col = {
        "fact_diagnoses": "start",
        "fact_prescriptions": "start",
        "fact_allergies": "start",
        "fact_lab_results": "date",
    }
    parts = []
    for fact, raw in events.items():
        payer = (
            md5_key(F.when(F.col("payer") != "", F.col("payer")))
            if fact == "fact_prescriptions"
            else F.lit(None).cast("string")
        )
        parts.append(
            raw.select(
                F.lit(fact).alias("fact_table"),
                md5_key("patient").alias("patient_key"),
                md5_key(F.when(F.col("encounter") != "", F.col("encounter"))).alias(
                    "encounter_key"
                ),
                payer.alias("payer_key"),
                parse_date(date_col[fact]).alias("event_date"),
            )
        )
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    known = encounters.select(F.col("encounter_key").alias("_found_key")).distinct()
    no_key = F.concat(F.lit("none-"), F.xxhash64("patient_key", "payer_key", "event_date"))
    link = F.coalesce(rows["encounter_key"], no_key)
    return rows.join(known, link == known["_found_key"], "left").select(
        "fact_table",
        "patient_key",
        "encounter_key",
        "payer_key",
        "event_date",
        F.col("_found_key").isNotNull().alias("encounter_found"),
    )


def event_time_rows(exports: dict[str, DataFrame], encounters: DataFrame) -> DataFrame:
    """Dated events of every patient: encounters and the five event exports.

    ``encounters`` holds one raw encounter row per id (``patient, start, code,
    description``); ``exports`` maps the other export names to their raw rows.
    """
    spec = {
        "diagnosis": ("conditions", "start"),
        "prescription": ("medications", "start"),
        "allergy": ("allergies", "start"),
        "lab": ("observations", "date"),
        "procedure": ("procedures", "date"),
    }
    rows = encounters.select(
        md5_key("patient").alias("patient_key"),
        parse_timestamp("start").alias("event_time"),
        F.lit("encounter").alias("event_type"),
        "code",
        "description",
    )
    for event_type, (table, col) in spec.items():
        rows = rows.unionByName(
            exports[table].select(
                md5_key("patient").alias("patient_key"),
                parse_event_time(col).alias("event_time"),
                F.lit(event_type).alias("event_type"),
                "code",
                "description",
            )
        )
    return rows
