"""Typed star schema built from the all-text exports.

Dimensions and the encounter fact hold one row per distinct non-null natural
id; the first row of a repeated id in the export's row order wins.  Event facts
hold one row per source row, exact repeats included.

Every builder is a lazy projection of its export.  Event facts come in two
forms: ``*_rows`` gives the typed rows without a surrogate key (what the marts
read, so no aggregation is spent on keys nobody reads), and the ``fact_*``
functions add the stable per-row key used when the star is stored.

``conform_keys=True`` hashes the encounter and payer links of event facts so
they join to the encounter and payer dimensions; by default they keep the raw
id, as the exports give it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestar.functions.parsing import (
    MONEY,
    blank_to_null,
    completed_years,
    md5_key,
    packed_id,
    parse_amount,
    parse_date,
    parse_timestamp,
    unpacked_id,
)
from carestar.operators.copies import with_placed_row_keys, with_row_keys
from carestar.operators.ordering import first_row_per_key, last_row_per_key
from carestar.schemas import EXPORT_COLUMNS, STAR_SCHEMAS, primary_key


def _as_of(as_of: dt.date | str | None) -> Column:
    if as_of is None:
        return F.current_date()
    return F.lit(str(as_of)).cast("date")


def has_row_order(raw: DataFrame) -> bool:
    from carestar.sources.exports import ORDER_COLUMNS

    return all(c in raw.columns for c in ORDER_COLUMNS)


def _ordered(raw: DataFrame, keep: list[str]) -> DataFrame:
    """Keep the needed columns; pick the first row per id when row order is known."""
    if has_row_order(raw):
        return first_row_per_key(raw, "id", keep=keep)
    return raw.where(F.col("id").isNotNull()).dropDuplicates(["id"]).select(*keep)


def _conform(col: Column, conform: bool) -> Column:
    linked = blank_to_null(col)
    return md5_key(linked) if conform else linked


# ---------------------------------------------------------------- dimensions


# Export columns each patient-dimension column is computed from, in output order.
PATIENT_SOURCES: dict[str, tuple[str, ...]] = {
    "patient_key": ("id",),
    "patient_id": ("id",),
    "first_name": ("first",),
    "last_name": ("last",),
    "gender": ("gender",),
    "birth_date": ("birthdate",),
    "death_date": ("deathdate",),
    "current_or_death_age": ("birthdate", "deathdate"),
    "city": ("city",),
    "state": ("state",),
}
PATIENT_INPUTS = ["id", "birthdate", "deathdate", "first", "last", "gender", "city", "state"]


def _inputs(sources: dict, columns, order: list[str]) -> list[str]:
    """Export columns needed for ``columns``, plus ``id``, in export order."""
    needed = {"id"} | {c for col in columns for c in sources[col]}
    return [c for c in order if c in needed]


def patient_rows(
    raw: DataFrame, as_of: dt.date | str | None = None, columns=None
) -> DataFrame:
    """Typed patient rows, one per source row (no de-duplication)."""
    birth = parse_date("birthdate")
    death = parse_date(blank_to_null("deathdate"))
    exprs = {
        "patient_key": md5_key("id"),
        "patient_id": F.col("id"),
        "first_name": F.col("first"),
        "last_name": F.col("last"),
        "gender": F.col("gender"),
        "birth_date": birth,
        "death_date": death,
        "current_or_death_age": completed_years(birth, F.coalesce(death, _as_of(as_of))),
        "city": F.col("city"),
        "state": F.col("state"),
    }
    return raw.select(*[exprs[c].alias(c) for c in (columns or PATIENT_SOURCES)])


def dim_patients(raw: DataFrame, as_of: dt.date | str | None = None, columns=None) -> DataFrame:
    """Patient dimension; age in completed years at death or on ``as_of`` (default today).

    ``columns`` limits the result to the dimension columns a consumer reads:
    the first row per id is then picked over only the export columns those
    need, so the scan and the shuffle carry nothing else.  The row picked is
    the same either way.
    """
    columns = list(columns or PATIENT_SOURCES)
    return patient_rows(_ordered(raw, _inputs(PATIENT_SOURCES, columns, PATIENT_INPUTS)), as_of, columns)


def latest_patients(raw: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Patient dimension rows from the *last* row of every id in row order.

    Used when re-exported rows are corrections that replace earlier ones.
    """
    return patient_rows(last_row_per_key(raw, "id", keep=PATIENT_INPUTS), as_of)


# Export columns each provider-dimension column is computed from, in output order.
PROVIDER_SOURCES: dict[str, tuple[str, ...]] = {
    "provider_key": ("id",),
    "provider_id": ("id",),
    "provider_name": ("name",),
    "specialty": ("specialty",),
    "city": ("city",),
    "state": ("state",),
}


def dim_providers(raw: DataFrame, columns=None) -> DataFrame:
    """Provider dimension; the organization link is dropped.  ``columns`` limits
    it to the columns a consumer reads, as for :func:`dim_patients`."""
    columns = list(columns or PROVIDER_SOURCES)
    keep = _inputs(PROVIDER_SOURCES, columns, ["id", "name", "specialty", "city", "state"])
    exprs = {
        "provider_key": md5_key("id"),
        "provider_id": F.col("id"),
        "provider_name": F.col("name"),
        "specialty": F.col("specialty"),
        "city": F.col("city"),
        "state": F.col("state"),
    }
    return _ordered(raw, keep).select(*[exprs[c].alias(c) for c in columns])


def dim_payers(raw: DataFrame) -> DataFrame:
    """Payer dimension; the headquarters state becomes ``state``."""
    keep = ["id", "name", "city", "state_headquartered"]
    return _ordered(raw, keep).select(
        md5_key("id").alias("payer_key"),
        F.col("id").alias("payer_id"),
        F.col("name").alias("payer_name"),
        "city",
        F.col("state_headquartered").alias("state"),
    )


# Export columns each organization-dimension column is computed from, in output order.
ORGANIZATION_SOURCES: dict[str, tuple[str, ...]] = {
    "organization_key": ("id",),
    "organization_id": ("id",),
    "organization_name": ("name",),
    "city": ("city",),
    "state": ("state",),
}


def dim_organizations(raw: DataFrame, columns=None) -> DataFrame:
    """Organization (facility) dimension.  ``columns`` limits it to the columns a
    consumer reads, as for :func:`dim_patients`."""
    columns = list(columns or ORGANIZATION_SOURCES)
    keep = _inputs(ORGANIZATION_SOURCES, columns, ["id", "name", "city", "state"])
    exprs = {
        "organization_key": md5_key("id"),
        "organization_id": F.col("id"),
        "organization_name": F.col("name"),
        "city": F.col("city"),
        "state": F.col("state"),
    }
    return _ordered(raw, keep).select(*[exprs[c].alias(c) for c in columns])


# ---------------------------------------------------------------- encounter fact

ENCOUNTER_INPUTS = [
    "id", "start", "stop", "patient", "organization", "provider", "payer", "encounterclass",
    "total_claim_cost", "payer_coverage",
]
# Export columns each encounter-fact column is computed from, in output order.
ENCOUNTER_SOURCES: dict[str, tuple[str, ...]] = {
    "encounter_key": ("id",),
    "patient_key": ("patient",),
    "provider_key": ("provider",),
    "payer_key": ("payer",),
    "organization_key": ("organization",),
    "encounter_class": ("encounterclass",),
    "encounter_start_timestamp": ("start",),
    "encounter_end_timestamp": ("stop",),
    "total_claim_cost": ("total_claim_cost",),
    "insurance_covered_amount": ("payer_coverage",),
    "patient_out_of_pocket_cost": ("total_claim_cost", "payer_coverage"),
}


def encounter_rows(raw: DataFrame, columns=None) -> DataFrame:
    """Typed encounter rows, one per source row (no de-duplication)."""
    billed = parse_amount("total_claim_cost")
    covered = parse_amount("payer_coverage")
    exprs = {
        "encounter_key": F.col("encounter_key") if "encounter_key" in raw.columns else md5_key("id"),
        "patient_key": md5_key("patient"),
        "provider_key": md5_key("provider"),
        "payer_key": md5_key("payer"),
        "organization_key": md5_key("organization"),
        "encounter_class": F.col("encounterclass"),
        "encounter_start_timestamp": parse_timestamp("start"),
        "encounter_end_timestamp": parse_timestamp("stop"),
        "total_claim_cost": billed,
        "insurance_covered_amount": covered,
        "patient_out_of_pocket_cost": (billed - covered).cast(MONEY),
    }
    return raw.select(*[exprs[c].alias(c) for c in (columns or ENCOUNTER_SOURCES)])


def fact_encounters(raw: DataFrame, columns=None) -> DataFrame:
    """Encounter fact: one row per encounter id with hashed links and claim amounts.

    Out-of-pocket is billed minus covered, NULL if either is missing, and may
    be negative when the payer covered more than was billed.  ``columns``
    limits the result to the fact columns a consumer reads, as for
    :func:`dim_patients`.
    """
    columns = list(columns or ENCOUNTER_SOURCES)
    keep = _inputs(ENCOUNTER_SOURCES, columns, ENCOUNTER_INPUTS)
    if "encounter_key" in columns and has_row_order(raw):
        # Grouped by the stored key, the rows already lie where a table bucketed by it wants them.
        # The ids of other tables travel packed.
        links = [c for c in keep if c in LINKS]
        keyed = raw.where(F.col("id").isNotNull()).withColumns({"encounter_key": md5_key("id")} | {c: packed_id(c) for c in links})
        first = first_row_per_key(keyed, "encounter_key", keep=["encounter_key", *[c for c in keep if c != "id"]])
        return encounter_rows(first.withColumns({c: unpacked_id(c) for c in links}), columns)
    return encounter_rows(_ordered(raw, keep), columns)


# ---------------------------------------------------------------- event facts


def diagnosis_rows(raw: DataFrame, conform_keys: bool = False, carry: tuple[str, ...] = ()) -> DataFrame:
    return raw.select(
        *carry,
        md5_key("patient").alias("patient_key"),
        _conform(F.col("encounter"), conform_keys).alias("encounter_key"),
        F.col("code").alias("condition_code"),
        F.col("description").alias("condition_description"),
        parse_date("start").alias("diagnosis_onset_date"),
    )


def prescription_rows(raw: DataFrame, conform_keys: bool = False, carry: tuple[str, ...] = ()) -> DataFrame:
    return raw.select(
        *carry,
        md5_key("patient").alias("patient_key"),
        _conform(F.col("encounter"), conform_keys).alias("encounter_key"),
        _conform(F.col("payer"), conform_keys).alias("payer_key"),
        F.col("code").alias("medication_code"),
        F.col("description").alias("medication_name"),
        parse_date("start").alias("prescription_start_date"),
        parse_date("stop").alias("prescription_end_date"),
        parse_amount("totalcost").alias("total_cost"),
    )


def allergy_rows(raw: DataFrame, conform_keys: bool = False, carry: tuple[str, ...] = ()) -> DataFrame:
    return raw.select(
        *carry,
        md5_key("patient").alias("patient_key"),
        _conform(F.col("encounter"), conform_keys).alias("encounter_key"),
        F.col("code").alias("allergy_code"),
        F.col("description").alias("allergy_description"),
        parse_date("start").alias("allergy_start_date"),
    )


def lab_rows(raw: DataFrame, conform_keys: bool = False, carry: tuple[str, ...] = ()) -> DataFrame:
    return raw.select(
        *carry,
        md5_key("patient").alias("patient_key"),
        _conform(F.col("encounter"), conform_keys).alias("encounter_key"),
        F.col("code").alias("loinc_code"),
        F.col("description").alias("lab_description"),
        parse_amount("value").alias("numeric_value"),
        F.col("units"),
        parse_timestamp("date").alias("text_date"),
    )


EVENT_ROWS = {
    "fact_diagnoses": ("conditions", diagnosis_rows),
    "fact_prescriptions": ("medications", prescription_rows),
    "fact_allergies": ("allergies", allergy_rows),
    "fact_lab_results": ("observations", lab_rows),
}


# Export columns that hold ids of other tables.
LINKS = ("patient", "encounter", "organization", "provider", "payer")


def _keyed(table: str, raw: DataFrame, conform_keys: bool) -> DataFrame:
    export, rows = EVENT_ROWS[table]
    key = primary_key(table)
    source = raw.select(*EXPORT_COLUMNS[export])
    return rows(with_row_keys(source, key), conform_keys, carry=(key,))


def placed_events(table: str, raw: DataFrame, buckets: int, export_id: str | None = None) -> DataFrame:
    """An event fact as it is stored: its rows placed by key in ``buckets`` partitions.

    With ``export_id`` the keys belong to that export.
    """
    export, rows = EVENT_ROWS[table]
    key = primary_key(table)
    keyed = with_placed_row_keys(raw.select(*EXPORT_COLUMNS[export]), key, buckets, export_id, ids=LINKS)
    return _select_star(table, rows(keyed, carry=(key,)))


def _select_star(table: str, df: DataFrame) -> DataFrame:
    return df.select(*STAR_SCHEMAS[table].fieldNames())


def fact_diagnoses(raw: DataFrame, conform_keys: bool = False) -> DataFrame:
    """Diagnosis fact: one row per condition row, with a stable row key."""
    return _select_star("fact_diagnoses", _keyed("fact_diagnoses", raw, conform_keys))


def fact_prescriptions(raw: DataFrame, conform_keys: bool = False) -> DataFrame:
    """Prescription fact: one row per medication row, with a stable row key."""
    return _select_star("fact_prescriptions", _keyed("fact_prescriptions", raw, conform_keys))


def fact_allergies(raw: DataFrame, conform_keys: bool = False) -> DataFrame:
    """Allergy fact: one row per allergy row, with a stable row key."""
    return _select_star("fact_allergies", _keyed("fact_allergies", raw, conform_keys))


def fact_lab_results(raw: DataFrame, conform_keys: bool = False) -> DataFrame:
    """Lab fact: one row per observation row, with a stable row key."""
    return _select_star("fact_lab_results", _keyed("fact_lab_results", raw, conform_keys))


BUILDERS = {
    "dim_patients": dim_patients,
    "dim_providers": dim_providers,
    "dim_payers": dim_payers,
    "dim_organizations": dim_organizations,
    "fact_encounters": fact_encounters,
    "fact_diagnoses": fact_diagnoses,
    "fact_prescriptions": fact_prescriptions,
    "fact_allergies": fact_allergies,
    "fact_lab_results": fact_lab_results,
}
