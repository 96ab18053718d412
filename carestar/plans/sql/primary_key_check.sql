-- primary_key_check: expected key check of a correct star load, in DuckDB SQL over the raw export tables.
-- Dimensions and the encounter fact hold one row per distinct non-null id; event facts one row per source row.
SELECT 'dim_patients' AS table_name, 'patient_key' AS key_column, count(DISTINCT id) AS rows, 0 AS null_keys, 0 AS repeated_keys FROM raw_patients
UNION ALL SELECT 'dim_providers', 'provider_key', count(DISTINCT id), 0, 0 FROM raw_providers
UNION ALL SELECT 'dim_payers', 'payer_key', count(DISTINCT id), 0, 0 FROM raw_payers
UNION ALL SELECT 'dim_organizations', 'organization_key', count(DISTINCT id), 0, 0 FROM raw_organizations
UNION ALL SELECT 'fact_encounters', 'encounter_key', count(DISTINCT id), 0, 0 FROM raw_encounters
UNION ALL SELECT 'fact_diagnoses', 'diagnosis_fact_key', count(*), 0, 0 FROM raw_conditions
UNION ALL SELECT 'fact_prescriptions', 'prescription_fact_key', count(*), 0, 0 FROM raw_medications
UNION ALL SELECT 'fact_allergies', 'allergy_fact_key', count(*), 0, 0 FROM raw_allergies
UNION ALL SELECT 'fact_lab_results', 'lab_fact_key', count(*), 0, 0 FROM raw_observations
