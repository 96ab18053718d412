"""Declared schemas of the raw exports and of the star schema.

Landing schemas are fixed and all-text: every export column is a nullable
string, in the export's column order.  Schemas are never inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Column names of the ten EHR exports, in export order.
EXPORT_COLUMNS: dict[str, tuple[str, ...]] = {
    "patients": (
        "id", "birthdate", "deathdate", "ssn", "drivers", "passport", "prefix", "first",
        "last", "suffix", "maiden", "marital", "race", "ethnicity", "gender", "birthplace",
        "address", "city", "state", "county", "fips", "zip", "lat", "lon",
        "healthcare_expenses", "healthcare_coverage", "income",
    ),
    "encounters": (
        "id", "start", "stop", "patient", "organization", "provider", "payer",
        "encounterclass", "code", "description", "base_encounter_cost", "total_claim_cost",
        "payer_coverage", "reasoncode", "reasondescription",
    ),
    "providers": (
        "id", "organization", "name", "gender", "specialty", "address", "city", "state",
        "zip", "lat", "lon", "encounters", "procedures",
    ),
    "payers": (
        "id", "name", "address", "city", "state_headquartered", "zip", "phone",
        "amount_covered", "amount_uncovered", "revenue", "covered_encounters",
        "uncovered_encounters", "covered_medications", "uncovered_medications",
        "covered_procedures", "uncovered_procedures", "unique_customers", "qols_avg",
    ),
    "organizations": (
        "id", "name", "address", "city", "state", "zip", "lat", "lon", "phone", "revenue",
        "utilization",
    ),
    "conditions": ("start", "stop", "patient", "encounter", "code", "description"),
    "medications": (
        "start", "stop", "patient", "payer", "encounter", "code", "description", "base_cost",
        "payer_coverage", "dispenses", "totalcost", "reasoncode", "reasondescription",
    ),
    "allergies": ("start", "stop", "patient", "encounter", "code", "description"),
    "observations": (
        "date", "patient", "encounter", "category", "code", "description", "value", "units",
        "type",
    ),
    "procedures": (
        "date", "patient", "encounter", "code", "description", "base_cost", "reasoncode",
        "reasondescription",
    ),
}

EXPORTS: tuple[str, ...] = tuple(EXPORT_COLUMNS)

# Further raw tables that reports read but the warehouse does not stage.
REPORT_COLUMNS: dict[str, tuple[str, ...]] = {
    "procedure_claims": (
        "id", "date", "patient", "encounter", "payer", "code", "description", "billed_amount",
        "payer_paid", "reasoncode", "reasondescription",
    ),
}

# Exports whose rows carry a natural id in column ``id``.
ID_EXPORTS: tuple[str, ...] = ("patients", "providers", "payers", "organizations", "encounters")


def export_schema(table: str) -> T.StructType:
    """All-text landing schema of one export."""
    columns = (EXPORT_COLUMNS | REPORT_COLUMNS)[table]
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def staging_name(table: str) -> str:
    return f"staging_{table}"


_S, _D, _TS, _I = T.StringType(), T.DateType(), T.TimestampNTZType(), T.IntegerType()
_MONEY = T.DecimalType(12, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Typed star schema; the first column of every table is its primary key.
STAR_SCHEMAS: dict[str, T.StructType] = {
    "dim_patients": _struct(
        ("patient_key", _S), ("patient_id", _S), ("first_name", _S), ("last_name", _S),
        ("gender", _S), ("birth_date", _D), ("death_date", _D), ("current_or_death_age", _I),
        ("city", _S), ("state", _S),
    ),
    "dim_providers": _struct(
        ("provider_key", _S), ("provider_id", _S), ("provider_name", _S), ("specialty", _S),
        ("city", _S), ("state", _S),
    ),
    "dim_payers": _struct(
        ("payer_key", _S), ("payer_id", _S), ("payer_name", _S), ("city", _S), ("state", _S),
    ),
    "dim_organizations": _struct(
        ("organization_key", _S), ("organization_id", _S), ("organization_name", _S),
        ("city", _S), ("state", _S),
    ),
    "fact_encounters": _struct(
        ("encounter_key", _S), ("patient_key", _S), ("provider_key", _S), ("payer_key", _S),
        ("organization_key", _S), ("encounter_class", _S), ("encounter_start_timestamp", _TS),
        ("encounter_end_timestamp", _TS), ("total_claim_cost", _MONEY),
        ("insurance_covered_amount", _MONEY), ("patient_out_of_pocket_cost", _MONEY),
    ),
    "fact_diagnoses": _struct(
        ("diagnosis_fact_key", _S), ("patient_key", _S), ("encounter_key", _S),
        ("condition_code", _S), ("condition_description", _S), ("diagnosis_onset_date", _D),
    ),
    "fact_prescriptions": _struct(
        ("prescription_fact_key", _S), ("patient_key", _S), ("encounter_key", _S),
        ("payer_key", _S), ("medication_code", _S), ("medication_name", _S),
        ("prescription_start_date", _D), ("prescription_end_date", _D), ("total_cost", _MONEY),
    ),
    "fact_allergies": _struct(
        ("allergy_fact_key", _S), ("patient_key", _S), ("encounter_key", _S),
        ("allergy_code", _S), ("allergy_description", _S), ("allergy_start_date", _D),
    ),
    "fact_lab_results": _struct(
        ("lab_fact_key", _S), ("patient_key", _S), ("encounter_key", _S), ("loinc_code", _S),
        ("lab_description", _S), ("numeric_value", _MONEY), ("units", _S), ("text_date", _TS),
    ),
}

STAR_TABLES: tuple[str, ...] = tuple(STAR_SCHEMAS)
DIMENSIONS: tuple[str, ...] = ("dim_patients", "dim_providers", "dim_payers", "dim_organizations")
EVENT_FACTS: tuple[str, ...] = (
    "fact_diagnoses", "fact_prescriptions", "fact_allergies", "fact_lab_results",
)

# Export each star table is built from.
STAR_SOURCE: dict[str, str] = {
    "dim_patients": "patients",
    "dim_providers": "providers",
    "dim_payers": "payers",
    "dim_organizations": "organizations",
    "fact_encounters": "encounters",
    "fact_diagnoses": "conditions",
    "fact_prescriptions": "medications",
    "fact_allergies": "allergies",
    "fact_lab_results": "observations",
}


def primary_key(table: str) -> str:
    return STAR_SCHEMAS[table].fieldNames()[0]


def ddl(schema: T.StructType) -> str:
    """Column list for ``CREATE TABLE``."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
