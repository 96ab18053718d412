"""Ready-to-run jobs over a folder of raw exports.

Every job takes ``(spark, source_dir)``, reads the ``raw_<table>.parquet``
exports it needs from ``source_dir`` and returns a DataFrame.  Jobs that
store tables (loads, published marts, streams) write below the session's
shared checkpoint folder (see :mod:`carestar.session`), in a fresh folder per
run, and return what they stored.

Dated reports use a fixed report date so that repeated runs agree:
``REPORT_DATE`` for ages, ``ALERT_DATE`` for the active-prescription screen.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.operators.components import delete, written
from carestar.operators.copies import content_digest, row_digest, with_row_keys
from carestar.operators.ordering import first_row_per_key
from carestar.operators.sequencing import number_within_groups
from carestar.plans import approx, care, identity, marts, outcomes, quality, reports, research, screening, star
from carestar.plans.marts import (
    ENCOUNTER_MEASURE_COLUMNS,
    MART_PATIENT_COLUMNS,
    PAYER_MART_COLUMNS,
)
from carestar.plans.nightly import apply_exports
from carestar.plans.releases import publish_marts
from carestar.plans.warehouse import MART_NAMES, Warehouse, view_name
from carestar.schemas import (
    EVENT_FACTS,
    EXPORT_COLUMNS,
    EXPORTS,
    STAR_SCHEMAS,
    STAR_SOURCE,
    STAR_TABLES,
    staging_name,
)
from carestar.session import new_run_dir, run_suffix, shared_root
from carestar.sources.csv_landing import check_header, read_csv_export
from carestar.sources.exports import export_path, read_export
from carestar.streaming import ingest

# Date on which ages are computed in the warehouse reports.
REPORT_DATE = dt.date(2025, 2, 28)
# Day on which prescriptions are screened for named allergens.
ALERT_DATE = dt.date(2020, 6, 30)


class Exports:
    """Typed views of one export folder, built lazily on first use."""

    def __init__(self, spark: SparkSession, source_dir: str, as_of: dt.date = REPORT_DATE):
        self.spark, self.source_dir, self.as_of = spark, source_dir, as_of

    def raw(self, table: str, ordered: bool = False) -> DataFrame:
        return read_export(self.spark, self.source_dir, table, ordered=ordered)

    # Dimensions and the encounter fact: first row per id in row order.  Naming
    # the columns a job reads keeps the others out of the scan and the shuffle.
    def dim_patients(self, *columns: str) -> DataFrame:
        return star.dim_patients(self.raw("patients", ordered=True), self.as_of, columns or None)

    def dim_providers(self, *columns: str) -> DataFrame:
        return star.dim_providers(self.raw("providers", ordered=True), columns or None)

    def dim_payers(self) -> DataFrame:
        return star.dim_payers(self.raw("payers", ordered=True))

    def dim_organizations(self, *columns: str) -> DataFrame:
        return star.dim_organizations(self.raw("organizations", ordered=True), columns or None)

    def fact_encounters(self, *columns: str) -> DataFrame:
        return star.fact_encounters(self.raw("encounters", ordered=True), columns or None)

    # event facts without their row key (what the marts read)
    def diagnoses(self, conform_keys: bool = False) -> DataFrame:
        return star.diagnosis_rows(self.raw("conditions"), conform_keys)

    def prescriptions(self, conform_keys: bool = False) -> DataFrame:
        return star.prescription_rows(self.raw("medications"), conform_keys)

    def allergies(self, conform_keys: bool = False) -> DataFrame:
        return star.allergy_rows(self.raw("allergies"), conform_keys)

    def labs(self, conform_keys: bool = False) -> DataFrame:
        return star.lab_rows(self.raw("observations"), conform_keys)


# ---------------------------------------------------------------- star tables


def dim_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patient dimension with ages on the report date."""
    return Exports(spark, source_dir).dim_patients()


def dim_providers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Provider dimension."""
    return Exports(spark, source_dir).dim_providers()


def dim_payers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payer dimension."""
    return Exports(spark, source_dir).dim_payers()


def dim_organizations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Organization dimension."""
    return Exports(spark, source_dir).dim_organizations()


def fact_encounters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encounter fact."""
    return Exports(spark, source_dir).fact_encounters()


def fact_diagnoses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Diagnosis fact with stable row keys."""
    return star.fact_diagnoses(read_export(spark, source_dir, "conditions"))


def fact_prescriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prescription fact with stable row keys."""
    return star.fact_prescriptions(read_export(spark, source_dir, "medications"))


def fact_allergies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allergy fact with stable row keys."""
    return star.fact_allergies(read_export(spark, source_dir, "allergies"))


def fact_lab_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lab fact with stable row keys."""
    return star.fact_lab_results(read_export(spark, source_dir, "observations"))


# ---------------------------------------------------------------- marts


def published(spark: SparkSession, name: str, mart: DataFrame) -> DataFrame:
    """Publish a mart as the session's view ``vw_<name>`` and return it."""
    mart.createOrReplaceTempView(view_name(name))
    return spark.table(view_name(name))


def hypertension_cohort_progression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hypertension pathway per diagnosed patient."""
    x = Exports(spark, source_dir)
    mart = marts.hypertension_cohort_progression(
        x.dim_patients(*MART_PATIENT_COLUMNS), x.diagnoses(), x.labs(), x.prescriptions()
    )
    return published(spark, "hypertension_cohort_progression", mart)


def hypertension_cohort_same_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hypertension pathway counting readings any time on the diagnosis day."""
    x = Exports(spark, source_dir)
    return marts.hypertension_cohort_progression(
        x.dim_patients(*MART_PATIENT_COLUMNS), x.diagnoses(), x.labs(), x.prescriptions(),
        same_day=True,
    )


def medication_allergy_safety_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prescriptions paired with the patient's recorded allergies, with a risk label."""
    x = Exports(spark, source_dir)
    mart = marts.medication_allergy_safety_alerts(
        x.dim_patients(*MART_PATIENT_COLUMNS), x.prescriptions(), x.allergies()
    )
    return published(spark, "medication_allergy_safety_alerts", mart)


def provider_utilization_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Provider workload per encounter class, idle providers included."""
    x = Exports(spark, source_dir)
    mart = marts.provider_utilization_performance(
        x.dim_providers("provider_key", "provider_name", "specialty"),
        x.fact_encounters(*ENCOUNTER_MEASURE_COLUMNS),
    )
    return published(spark, "provider_utilization_performance", mart)


def payer_claim_leakage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claims and coverage per payer, idle payers included."""
    x = Exports(spark, source_dir)
    mart = marts.payer_claim_leakage(x.dim_payers(), x.fact_encounters(*PAYER_MART_COLUMNS))
    return published(spark, "payer_claim_leakage", mart)


def first_hypertension_diagnosis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Earliest hypertension onset per patient."""
    return marts.first_hypertension_diagnosis(Exports(spark, source_dir).diagnoses())


def elevated_bp_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Blood-pressure readings at or above their threshold."""
    return marts.elevated_bp_readings(Exports(spark, source_dir).labs())


def first_elevated_reading_before_diagnosis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Earliest high reading at or before each patient's diagnosis midnight."""
    x = Exports(spark, source_dir)
    anchors = marts.first_hypertension_diagnosis(x.diagnoses())
    return marts.first_elevated_reading_before_diagnosis(anchors, x.labs())


def first_prescription_after_diagnosis(spark: SparkSession, source_dir: str) -> DataFrame:
    """First prescription on or after each patient's diagnosis date."""
    x = Exports(spark, source_dir)
    anchors = marts.first_hypertension_diagnosis(x.diagnoses())
    return marts.first_prescription_after_diagnosis(anchors, x.prescriptions())


# ---------------------------------------------------------------- dashboards and summaries


def provider_linkage_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Providers, idle providers and encounter share per specialty."""
    x = Exports(spark, source_dir)
    return reports.provider_linkage_profile(
        x.dim_providers("provider_key", "specialty"), x.fact_encounters("provider_key")
    )


def encounter_class_throughput(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visits, patients, minutes and revenue per encounter class."""
    x = Exports(spark, source_dir)
    return reports.encounter_class_throughput(
        x.dim_providers("provider_key"), x.fact_encounters(*ENCOUNTER_MEASURE_COLUMNS)
    )


def payer_mix_by_encounter_class(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each payer's share of visits and billed amount within each encounter class."""
    x = Exports(spark, source_dir)
    encounters = x.fact_encounters("encounter_key", "payer_key", "encounter_class", "total_claim_cost")
    return reports.payer_mix_by_encounter_class(x.dim_payers(), encounters)


def monthly_encounter_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visits, patients, billed and covered amounts per month and encounter class."""
    encounters = Exports(spark, source_dir).fact_encounters(
        "encounter_key", "patient_key", "encounter_class", "encounter_start_timestamp",
        "total_claim_cost", "insurance_covered_amount",
    )
    return reports.monthly_encounter_trend(encounters)


def active_drug_allergy_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prescriptions active on the alert date that name a recorded allergen."""
    x = Exports(spark, source_dir)
    return reports.active_drug_allergy_alerts(
        x.dim_patients("patient_key"), x.prescriptions(), x.allergies(), ALERT_DATE
    )


def executive_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """One headline row over the payer mart and the safety-alert counts."""
    x = Exports(spark, source_dir)
    high_risk = marts.high_risk_alert_counts(
        x.dim_patients("patient_key"), x.prescriptions(), x.allergies()
    )
    return reports.executive_overview(payer_claim_leakage(spark, source_dir), high_risk)


def cohort_progression_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hypertension pathway per ten-year age band and gender."""
    return reports.cohort_progression_matrix(hypertension_cohort_progression(spark, source_dir))


def prescription_allergy_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-patient size of the prescription-by-allergy fan-out."""
    x = Exports(spark, source_dir)
    return reports.prescription_allergy_pairs(x.prescriptions(), x.allergies())


def patient_age_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Age of every patient on the report date, or at death."""
    patients = Exports(spark, source_dir).dim_patients(
        "patient_key", "birth_date", "death_date", "current_or_death_age"
    )
    return reports.patient_age_as_of(patients)


def encounter_duration_minutes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact length of every encounter in minutes."""
    encounters = Exports(spark, source_dir).fact_encounters(
        "encounter_key", "encounter_class", "encounter_start_timestamp", "encounter_end_timestamp"
    )
    return reports.encounter_duration_minutes(encounters)


def distinct_prescription_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct prescription events with the number of rows merged."""
    return reports.distinct_prescription_events(Exports(spark, source_dir).prescriptions())


def encounter_class_label_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw encounter class spellings against the canonical classes."""
    return reports.encounter_class_label_audit(
        Exports(spark, source_dir).fact_encounters("encounter_class")
    )


def lab_results_by_code_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Readings, numeric and text values and value range per lab code and unit."""
    return reports.lab_results_by_code_summary(read_export(spark, source_dir, "observations"))


def prescription_cost_by_payer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prescriptions and drug cost per payer."""
    x = Exports(spark, source_dir)
    return reports.prescription_cost_by_payer(x.prescriptions(), x.dim_payers())


def conform_event_fact_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Event rows with hashed encounter and payer links and an encounter-found flag."""
    x = Exports(spark, source_dir)
    events = {
        "fact_diagnoses": x.raw("conditions"),
        "fact_prescriptions": x.raw("medications"),
        "fact_allergies": x.raw("allergies"),
        "fact_lab_results": x.raw("observations"),
    }
    return reports.conform_event_fact_keys(events, x.fact_encounters("encounter_key"))


def event_fact_row_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every observation row with its stable row key and occurrence number."""
    raw = read_export(spark, source_dir, "observations")
    cols = list(EXPORT_COLUMNS["observations"])
    keyed = with_row_keys(raw, "row_key", cols, keep_occurrence=True)
    return keyed.select("row_key", "occurrence", *cols)


def patient_event_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every patient's events from all six exports, numbered in time order."""
    shared_root(spark)
    x = Exports(spark, source_dir)
    encounters = first_row_per_key(
        x.raw("encounters", ordered=True), "id", keep=["id", "patient", "start", "code", "description"]
    )
    exports = {t: x.raw(t) for t in ("conditions", "medications", "allergies", "observations", "procedures")}
    events = reports.event_time_rows(exports, encounters)
    order = [
        F.col("event_time").asc_nulls_last(),
        F.col("event_type").asc_nulls_last(),
        F.col("code").asc_nulls_last(),
        F.col("description").asc_nulls_last(),
    ]
    numbered = number_within_groups(events, "patient_key", order)
    return numbered.select("patient_key", "seq", "event_time", "event_type", "code", "description")


def patient_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patient ids grouped by shared social security, licence or passport numbers."""
    shared_root(spark)
    return identity.patient_identity_clusters(read_export(spark, source_dir, "patients"))


def consolidate_patient_identities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store a star in which everybody registered under several ids is one patient; rows per person."""
    tables = ("patients", "encounters", "conditions", "medications", "allergies", "observations")
    return identity.consolidate_patients(new_warehouse(spark, "persons"), ordered_exports(spark, source_dir, tables))


# ---------------------------------------------------------------- care outcomes and facility costs


def encounter_readmissions_30d(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inpatient stays followed by another inpatient stay within 30 days, per
    provider and payer of the first stay."""
    shared_root(spark)
    x = Exports(spark, source_dir)
    stays = x.fact_encounters(
        "encounter_key", "patient_key", "provider_key", "payer_key", "encounter_class",
        "encounter_start_timestamp", "encounter_end_timestamp",
    )
    return outcomes.encounter_readmissions(
        x.dim_providers("provider_key", "provider_name"), x.dim_payers(), stays
    )


def readmission_reasons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Diagnoses recorded at inpatient stays that were 30-day readmissions, per code."""
    shared_root(spark)
    x = Exports(spark, source_dir)
    stays = x.fact_encounters(
        "encounter_key", "patient_key", "provider_key", "payer_key", "encounter_class",
        "encounter_start_timestamp", "encounter_end_timestamp",
    )
    return outcomes.readmission_reasons(stays, x.diagnoses(conform_keys=True))


def hypertension_control_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per diagnosis year: hypertension patients treated, followed up and
    controlled below 140/90 at their latest readings since treatment."""
    x = Exports(spark, source_dir)
    return outcomes.hypertension_control_rate(
        x.dim_patients("patient_key"), x.diagnoses(), x.labs(), x.prescriptions()
    )


def hypertension_followup_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per age band and gender: hypertension patients with and without a
    blood-pressure reading in the 365 days after diagnosis."""
    x = Exports(spark, source_dir)
    patients = x.dim_patients("patient_key", "gender", "current_or_death_age")
    return outcomes.hypertension_followup_gaps(patients, x.diagnoses(), x.labs())


def medication_therapy_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gaps of more than 30 days between consecutive prescriptions of a patient's drug."""
    shared_root(spark)
    return outcomes.medication_therapy_gaps(Exports(spark, source_dir).prescriptions())


def procedure_cost_by_organization(spark: SparkSession, source_dir: str) -> DataFrame:
    """Procedures, patients and base cost per facility, linked through encounters."""
    x = Exports(spark, source_dir)
    sites = first_row_per_key(x.raw("encounters", ordered=True), "id", keep=["id", "organization"])
    return outcomes.procedure_cost_by_organization(
        x.dim_organizations("organization_key", "organization_name"),
        sites,
        outcomes.procedure_rows(x.raw("procedures")),
    )


# ---------------------------------------------------------------- data quality


def _all_exports(spark: SparkSession, source_dir: str, ordered: bool = False) -> dict:
    return {t: read_export(spark, source_dir, t, ordered=ordered) for t in EXPORTS}


def staging_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, NULLs, blanks, padding, distinct values and longest value per export column."""
    return quality.staging_column_profile(_all_exports(spark, source_dir))


def approx_column_distinct_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact NULL counts and estimated distinct values per export column."""
    return quality.approx_column_distinct_profile(_all_exports(spark, source_dir))


def duplicate_source_rows_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact repeated rows per export."""
    return quality.duplicate_source_rows_report(_all_exports(spark, source_dir))


def repeated_id_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated ids whose rows disagree, by column."""
    return quality.repeated_id_conflicts(_all_exports(spark, source_dir))


def orphan_reference_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL and unresolved references of every fact."""
    x = Exports(spark, source_dir)
    facts = {
        "fact_encounters": x.fact_encounters(
            "patient_key", "provider_key", "payer_key", "organization_key"
        ),
        "fact_diagnoses": x.diagnoses(),
        "fact_prescriptions": x.prescriptions(),
        "fact_allergies": x.allergies(),
        "fact_lab_results": x.labs(),
    }
    return quality.orphan_reference_report(facts, quality.reference_targets(_all_exports(spark, source_dir)))


def quarantine_invalid_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source rows with a missing natural id or a value that does not parse, from
    the quarantine table they are written to."""
    return new_warehouse(spark, "quarantine").store_quarantine(ordered_exports(spark, source_dir))


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows arriving after later-dated rows, per time-ordered export."""
    tables = ("encounters", "conditions", "medications", "allergies", "observations", "procedures")
    return quality.late_arrival_report(
        {t: read_export(spark, source_dir, t, ordered=True) for t in tables}
    )


# ---------------------------------------------------------------- care analytics


def provider_continuity_of_care(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of their patients' visits that each general-practice provider had."""
    x = Exports(spark, source_dir)
    return care.provider_continuity_of_care(
        x.dim_providers("provider_key", "provider_name", "specialty"),
        x.fact_encounters("encounter_key", "patient_key", "provider_key"),
    )


def diagnosis_to_procedure_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days from first diagnosis to first procedure for it, per condition code."""
    x = Exports(spark, source_dir)
    return care.diagnosis_to_procedure_lag(x.diagnoses(), x.raw("procedure_claims"))


def payer_procedure_leakage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Procedure claims and coverage per payer, idle payers included."""
    x = Exports(spark, source_dir)
    return care.payer_procedure_leakage(x.dim_payers(), x.raw("procedure_claims"))


def facility_daily_census(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patients staying overnight per facility and date."""
    x = Exports(spark, source_dir)
    return care.facility_daily_census(
        x.dim_organizations("organization_key", "organization_name"),
        x.fact_encounters(
            "encounter_key", "patient_key", "organization_key", "encounter_start_timestamp", "encounter_end_timestamp"
        ),
    )


def comorbidity_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conditions found in the same patients, against chance."""
    return care.comorbidity_pairs(Exports(spark, source_dir).diagnoses())


def undiagnosed_hypertension_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Likelihood of hypertension for every patient with a blood pressure, to find the undiagnosed."""
    x = Exports(spark, source_dir)
    profiles = screening.pressure_profiles(x.dim_patients("patient_key"), x.diagnoses(), x.labs())
    # Fitting and scoring both read the profiles; stored, they cost one pass over the readings.
    return screening.hypertension_scores(written(profiles, new_run_dir(spark, "pressure-profiles")))


def deidentified_research_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patients with their diagnoses for research, each hidden among at least five alike."""
    x = Exports(spark, source_dir)
    patients = x.dim_patients("patient_key", "gender", "current_or_death_age", "state")
    # The first copy fixes the random ids; only the second, in their order, stays.
    by_key = new_run_dir(spark, "research-draft")
    draft = written(research.deidentified_patients(patients, x.diagnoses()), by_key)
    extract = written(draft.orderBy("research_id"), new_run_dir(spark, "research-extract"))
    delete(spark, by_key)
    return extract


# ---------------------------------------------------------------- approximate dashboards


def approx_unique_patients_per_provider(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visits and estimated distinct patients per provider."""
    encounters = Exports(spark, source_dir).fact_encounters("provider_key", "patient_key")
    return approx.approx_unique_patients_per_provider(encounters)


def approx_visit_duration_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate visit-length percentiles per encounter class."""
    encounters = Exports(spark, source_dir).fact_encounters(
        "encounter_class", "encounter_start_timestamp", "encounter_end_timestamp"
    )
    return approx.approx_visit_duration_quantiles(encounters)


def approx_bp_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate blood-pressure percentiles per code and year."""
    return approx.approx_bp_value_quantiles(Exports(spark, source_dir).labs())


def approx_distinct_patients_per_condition(spark: SparkSession, source_dir: str) -> DataFrame:
    """Diagnoses and estimated distinct patients per condition code."""
    return approx.approx_distinct_patients_per_condition(Exports(spark, source_dir).diagnoses())


# ---------------------------------------------------------------- stored warehouse


def new_warehouse(spark: SparkSession, label: str, as_of: dt.date = REPORT_DATE) -> Warehouse:
    """A warehouse in a fresh folder below the shared root, with its own namespaces."""
    root = new_run_dir(spark, label)
    sfx = run_suffix(root)
    return Warehouse(spark, root, star_db=f"dw_{sfx}", staging_db=f"staging_{sfx}", as_of=as_of)


def ordered_exports(spark: SparkSession, source_dir: str, tables=EXPORTS) -> dict[str, DataFrame]:
    return {t: read_export(spark, source_dir, t, ordered=True) for t in tables}


def load_star_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the nine star tables into an empty warehouse; rows stored per table.

    Rows without a natural id are left out of the star and written to the
    warehouse's quarantine table; stored keys are checked unique and non-null.
    """
    wh = new_warehouse(spark, "load")
    wh.load_star(ordered_exports(spark, source_dir))
    return wh.stored_counts()


def strict_star_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load an empty warehouse strictly: a table with any unusable source value stays empty."""
    return new_warehouse(spark, "strict").load_star_strictly(ordered_exports(spark, source_dir))


def append_event_exports(wh: Warehouse, first: dict[str, DataFrame], second: dict[str, DataFrame]) -> DataFrame:
    """Store the event facts from one export, append another, and deliver that one again.

    Returns the stored rows of each fact after every delivery, and ``repeats_kept``: rows of the second
    export that equal one of the first and are stored all the same.
    """
    wh.create()
    found = []
    for table in EVENT_FACTS:
        source = STAR_SOURCE[table]
        counts = []
        for export_id, exports in (("first", first), ("second", second), ("second", second)):
            wh.append_events(table, exports[source], export_id)
            counts.append(wh.rows(table))
        columns = EXPORT_COLUMNS[source]
        # One small digest per row is moved instead of the row.
        sides = [exports[source].select(row_digest(columns).alias("row"), F.lit(n).alias("later")) for n, exports in enumerate((first, second))]
        rows = sides[0].unionByName(sides[1]).groupBy("row").agg(F.min("later").alias("since"), F.sum("later").alias("repeats"))
        repeats = rows.where("since = 0").agg(F.coalesce(F.sum("repeats"), F.lit(0))).first()[0]
        found.append((table, *counts, repeats))
    return wh.spark.createDataFrame(
        found,
        "fact_table string, rows_after_first long, rows_after_second long, rows_after_redelivery long, repeats_kept long",
    )


def reload_star_no_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the star twice from the same exports and compare the stored tables."""
    wh = new_warehouse(spark, "reload")
    exports = ordered_exports(spark, source_dir)
    wh.load_star(exports)
    first = {t: (wh.rows(t), content_digest(wh.table(t))) for t in STAR_TABLES}
    wh.load_star(exports)
    rows = []
    for t in STAR_TABLES:
        count, content = first[t]
        rows.append((t, count, wh.rows(t), content_digest(wh.table(t)) == content))
    return spark.createDataFrame(
        rows,
        "table_name string, rows_after_first bigint, rows_after_second bigint, unchanged boolean",
    )


def primary_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the star, then count NULL and repeated keys of every stored table."""
    wh = new_warehouse(spark, "pkcheck")
    wh.load_star(ordered_exports(spark, source_dir))
    return quality.primary_key_check({t: wh.table(t) for t in STAR_TABLES})


def load_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source rows, rejected NULL ids, skipped repeats and stored rows per star table."""
    wh = new_warehouse(spark, "reconcile")
    exports = ordered_exports(spark, source_dir)
    wh.load_star(exports)
    frames = []
    for t in STAR_TABLES:
        raw = exports[STAR_SOURCE[t]]
        if t in EVENT_FACTS:
            source = raw.agg(
                F.count(F.lit(1)).alias("source_rows"),
                F.lit(0).alias("rejected_null_id"),
                F.lit(0).alias("_ids"),
            )
        else:
            source = raw.agg(
                F.count(F.lit(1)).alias("source_rows"),
                F.count_if(F.col("id").isNull()).alias("rejected_null_id"),
                F.count_distinct("id").alias("_ids"),
            )
        stored = wh.table(t).agg(F.count(F.lit(1)).alias("stored"))
        row = source.unionByName(stored, allowMissingColumns=True).agg(
            *[F.max(c).alias(c) for c in ("source_rows", "rejected_null_id", "_ids", "stored")]
        )
        skipped = (
            F.lit(0)
            if t in EVENT_FACTS
            else F.col("source_rows") - F.col("rejected_null_id") - F.col("_ids")
        )
        frames.append(
            row.select(
                F.lit(t).alias("table_name"),
                F.col("source_rows").cast("bigint"),
                F.col("rejected_null_id").cast("bigint"),
                skipped.cast("bigint").alias("skipped_repeats"),
                F.col("stored").cast("bigint"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def publish_analytics_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the star, publish the four marts as ``vw_*`` views and count them
    from a new session."""
    wh = new_warehouse(spark, "publish")
    wh.load_star(ordered_exports(spark, source_dir))
    publish_marts(wh)
    reader = spark.newSession()
    rows = [
        (view_name(m), reader.table(wh.table_name(view_name(m))).count()) for m in MART_NAMES
    ]
    return spark.createDataFrame(rows, "mart_name string, rows bigint")


def nightly_updates(wh: Warehouse, nights: list[dict[str, DataFrame]]) -> DataFrame:
    """Apply several nights' exports in turn; ``night, mart_name, rows, rows_new, rows_gone`` per night and mart."""
    changes = [apply_exports(wh, exports).select(F.lit(n).alias("night"), "*") for n, exports in enumerate(nights, 1)]
    return reduce(DataFrame.unionByName, changes)


def refresh_warehouse_from_csv(spark: SparkSession, csv_dir: str, wh: Warehouse) -> DataFrame:
    """The warehouse entry point: land CSV exports, load the star, publish the marts.

    ``csv_dir`` holds one folder (or file) ``<table>.csv`` per export.  Every
    header is checked before anything is written; one bad export stops the
    run before the load.  Returns ``layer, object_name, rows`` per object written.
    """
    for t in EXPORTS:
        check_header(spark, f"{csv_dir}/{t}.csv", t)
    staged = wh.stage({t: read_csv_export(spark, f"{csv_dir}/{t}.csv", t) for t in EXPORTS})
    wh.load_star({t: wh.staged(t) for t in EXPORTS if t != "procedures"})
    publish_marts(wh)
    rows = [("staging", name, n) for name, n in staged.items()]
    rows += [("star", t, wh.rows(t)) for t in STAR_TABLES]
    rows += [("mart", view_name(m), wh.rows(view_name(m))) for m in MART_NAMES]
    return spark.createDataFrame(rows, "layer string, object_name string, rows bigint")


def stage_csv_exports(spark: SparkSession, csv_dir: str, wh: Warehouse) -> DataFrame:
    """Land every CSV export into ``staging_<name>``; ``table_name, rows_landed, columns``."""
    for t in EXPORTS:
        check_header(spark, f"{csv_dir}/{t}.csv", t)
    staged = wh.stage({t: read_csv_export(spark, f"{csv_dir}/{t}.csv", t) for t in EXPORTS})
    rows = [(staging_name(t), staged[staging_name(t)], len(EXPORT_COLUMNS[t])) for t in EXPORTS]
    return spark.createDataFrame(rows, "table_name string, rows_landed bigint, columns int")


# ---------------------------------------------------------------- streams


def _stream_run(spark: SparkSession, label: str) -> tuple[str, str]:
    root = new_run_dir(spark, label)
    return f"{root}/sink", f"{root}/checkpoint"


def _run_twice(start) -> None:
    """Run an available-now stream, then restart it from its checkpoint (which must add nothing)."""
    for _ in range(2):
        start().awaitTermination()


def stream_encounter_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the encounter export into a stored encounter fact, with a restart."""
    sink, ckpt = _stream_run(spark, "stream-encounters")
    src = export_path(source_dir, "encounters")
    _run_twice(lambda: ingest.ingest_encounters(spark, src, sink, ckpt))
    return spark.read.schema(STAR_SCHEMAS["fact_encounters"]).parquet(sink)


def stream_observation_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream observation rows into a stored lab fact exactly once, with a restart."""
    sink, ckpt = _stream_run(spark, "stream-labs")
    src = export_path(source_dir, "observations")
    _run_twice(lambda: ingest.append_lab_results(spark, src, sink, ckpt))
    return spark.read.schema(STAR_SCHEMAS["fact_lab_results"]).parquet(sink)


def stream_elevated_bp_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream alerts for elevated blood-pressure readings, with a restart."""
    sink, ckpt = _stream_run(spark, "stream-bp")
    src = export_path(source_dir, "observations")
    _run_twice(lambda: ingest.elevated_bp_alerts(spark, src, sink, ckpt))
    return spark.read.parquet(sink)


def stream_hourly_vital_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream hourly vital-sign counts per code, late rows counted in their hour."""
    sink, ckpt = _stream_run(spark, "stream-vitals")
    src = export_path(source_dir, "observations")
    _run_twice(lambda: ingest.hourly_vital_counts(spark, src, sink, ckpt))
    return spark.read.parquet(sink)


def stream_payer_running_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream running claim totals per payer."""
    sink, ckpt = _stream_run(spark, "stream-payers")
    src = export_path(source_dir, "encounters")
    _run_twice(lambda: ingest.payer_running_totals(spark, src, sink, ckpt))
    return spark.read.parquet(sink)


def stream_prescription_allergy_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream prescriptions against the stored allergy fact; distinct alert rows."""
    sink, ckpt = _stream_run(spark, "stream-rx-alerts")
    src = export_path(source_dir, "medications")
    allergies = written(fact_allergies(spark, source_dir), new_run_dir(spark, "fact-allergies"))
    _run_twice(lambda: ingest.prescription_allergy_alerts(spark, src, allergies, sink, ckpt))
    return ingest.distinct_alerts(spark, sink)
