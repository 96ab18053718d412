"""Care analytics over the star: continuity of care, time to treatment, overnight
census, conditions that occur together, and procedure claims per payer.

Each report first reduces events to the few rows it needs per patient, day or
claim, so a patient, provider or facility with very many events is small by
the time anything is joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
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

GENERAL_PRACTICE = "GENERAL PRACTICE"


def provider_continuity_of_care(providers: DataFrame, encounters: DataFrame) -> DataFrame:
    """Per general-practice provider, the share of their patients' visits made to them.

    A provider's patients visited them at least once and anyone at least twice.  A
    patient counts in full for every provider they visited.  A provider without such
    patients has zero counts and a NULL share.
    """
    pairs = (
        encounters.where(F.col("patient_key").isNotNull())
        .groupBy("patient_key", "provider_key")
        .agg(F.count(F.lit(1)).alias("visits"))
    )
    totals = pairs.groupBy("patient_key").agg(F.sum("visits").alias("all_visits")).where("all_visits >= 2")
    general = providers.where(F.col("specialty") == GENERAL_PRACTICE).select("provider_key", "provider_name")
    measures = (
        pairs.join(general.select("provider_key"), "provider_key", "left_semi")
        .join(totals, "patient_key")
        .groupBy("provider_key")
        .agg(
            F.count(F.lit(1)).alias("patients"),
            F.sum("visits").alias("visits_to_provider"),
            F.sum("all_visits").alias("visits_total"),
        )
        .withColumn("_pct", F.col("visits_to_provider") * 100)
    )
    counts = ("patients", "visits_to_provider", "visits_total")
    return general.join(measures, "provider_key", "left").select(
        "provider_key",
        "provider_name",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts],
        rounded_quotient("_pct", "visits_total").alias("continuity_pct"),
    )


def diagnosis_to_procedure_lag(diagnoses: DataFrame, claims: DataFrame) -> DataFrame:
    """Per condition code, days from a patient's first diagnosis to their first procedure for it.

    ``claims`` are raw procedure claims whose ``reasoncode`` names the condition treated.
    Procedures before the diagnosis day do not count.  Codes without a dated diagnosis or
    a treated patient keep their row.
    """
    known = F.when(F.col("patient_key").isNotNull(), F.col("diagnosis_onset_date"))
    diagnosed = diagnoses.groupBy("patient_key", "condition_code").agg(F.min(known).alias("diagnosed_on"))
    treated_on = parse_date("date")
    procedures = (
        claims.where((F.col("reasoncode") != "") & F.col("patient").isNotNull() & treated_on.isNotNull())
        .select(
            md5_key("patient").alias("patient_key"),
            F.col("reasoncode").alias("condition_code"),
            treated_on.alias("treated_on"),
        )
        .distinct()
    )
    keys = ["patient_key", "condition_code"]
    lags = (
        diagnosed.join(procedures, keys)
        .where("treated_on >= diagnosed_on")
        .groupBy(*keys)
        .agg(F.min(F.datediff("treated_on", "diagnosed_on")).alias("days"))
    )
    per_code = (
        diagnosed.join(lags, keys, "left")
        .groupBy("condition_code")
        .agg(
            F.count("diagnosed_on").alias("patients_diagnosed"),
            F.count("days").alias("patients_treated"),
            F.sum("days").alias("_days"),
            F.percentile("days", F.lit(0.5)).alias("median_days"),
        )
    )
    return per_code.select(
        "condition_code",
        "patients_diagnosed",
        "patients_treated",
        rounded_quotient("_days", "patients_treated").alias("mean_days"),
        F.col("median_days").cast(WIDE_MONEY).alias("median_days"),
    )


def payer_procedure_leakage(payers: DataFrame, claims: DataFrame) -> DataFrame:
    """Per payer: procedures claimed, billed, paid and left to patients, and the share covered.

    Rows of one claim id are copies and count once.  Sums skip amounts that are
    missing or do not parse; an idle payer has 0 claims and NULL amounts.
    """
    billed, paid = parse_amount("billed_amount"), parse_amount("payer_paid")
    measures = (
        claims.select("id", "payer", "billed_amount", "payer_paid")
        .dropDuplicates(["id"])
        .groupBy(md5_key(blank_to_null("payer")).alias("payer_key"))
        .agg(
            F.count(F.lit(1)).alias("claims"),
            F.sum(billed).alias("billed"),
            F.sum(paid).alias("paid"),
            F.sum(billed - paid).alias("patient_share"),
        )
        .withColumn("_paid", cents("paid") * 100)
        .withColumn("_billed", cents("billed"))
    )
    return payers.select("payer_key", "payer_name").join(measures, "payer_key", "left").select(
        "payer_key",
        "payer_name",
        F.coalesce("claims", F.lit(0)).cast("bigint").alias("claims"),
        *[F.col(c).cast(WIDE_MONEY).alias(c) for c in ("billed", "paid", "patient_share")],
        rounded_quotient("_paid", "_billed").alias("coverage_pct"),
    )


def facility_daily_census(organizations: DataFrame, encounters: DataFrame) -> DataFrame:
    """Per facility and date, the visits and patients present at 00:00.

    A visit is present at its start but not at its end.  Visits without both times,
    or that span no midnight, are not counted, nor are unknown facilities.
    """
    start, end = F.col("encounter_start_timestamp"), F.col("encounter_end_timestamp")
    start_day = F.to_date(start)
    nights = encounters.select(
        "organization_key",
        "patient_key",
        F.when(start_day.cast("timestamp_ntz") == start, start_day).otherwise(F.date_add(start_day, 1)).alias("first"),
        F.to_date(end - F.expr("INTERVAL '0.000001' SECOND")).alias("last"),
    ).where("first <= last")
    census = (
        nights.groupBy("organization_key", "patient_key", "first", "last")
        .agg(F.count(F.lit(1)).alias("stays"))
        .select("organization_key", "patient_key", "stays", F.explode(F.sequence("first", "last")).alias("census_date"))
        .groupBy("organization_key", "census_date", "patient_key")
        .agg(F.sum("stays").alias("stays"))
        .groupBy("organization_key", "census_date")
        .agg(F.sum("stays").alias("stays"), F.count("patient_key").alias("patients"))
    )
    return census.join(organizations.select("organization_key", "organization_name"), "organization_key").select(
        "organization_key", "organization_name", "census_date", "stays", "patients"
    )


def comorbidity_pairs(diagnoses: DataFrame) -> DataFrame:
    """Pairs of condition codes that patients have together, and their lift over chance.

    Patients with the same set of codes are counted first, so pairs are formed once per
    distinct set.  A set is bounded by the number of codes in use.
    """
    sets = (
        diagnoses.where(F.col("patient_key").isNotNull())
        .groupBy("patient_key")
        .agg(F.array_sort(F.collect_set("condition_code")).alias("codes"))
        .groupBy("codes")
        .agg(F.count(F.lit(1)).alias("patients"))
    )
    everyone = sets.agg(F.sum("patients")).scalar()
    single = sets.select(F.explode("codes").alias("code"), "patients").groupBy("code").agg(F.sum("patients").alias("n"))
    pairs = (
        sets.select("codes", "patients", F.posexplode("codes").alias("place", "code_a"))
        .select("code_a", "patients", F.explode(F.expr("slice(codes, place + 2, size(codes))")).alias("code_b"))
        .groupBy("code_a", "code_b")
        .agg(F.sum("patients").alias("patients_both"))
    )
    return (
        pairs.join(single.select(F.col("code").alias("code_a"), F.col("n").alias("patients_a")), "code_a")
        .join(single.select(F.col("code").alias("code_b"), F.col("n").alias("patients_b")), "code_b")
        .select(
            "code_a",
            "code_b",
            "patients_both",
            "patients_a",
            "patients_b",
            (
                F.col("patients_both").cast("double") * everyone / (F.col("patients_a").cast("double") * F.col("patients_b"))
            ).alias("lift"),
        )
    )
