-- load_reconciliation: expected reconciliation of a first star load, in DuckDB SQL over the raw export tables.
-- Dimensions and the encounter fact keep the first row of each non-null id; event facts keep every row.
SELECT 'dim_patients' AS table_name, count(*) AS source_rows, count(*) FILTER (WHERE id IS NULL) AS rejected_null_id, count(id) - count(DISTINCT id) AS skipped_repeats, count(DISTINCT id) AS stored FROM raw_patients
UNION ALL SELECT 'dim_providers', count(*), count(*) FILTER (WHERE id IS NULL), count(id) - count(DISTINCT id), count(DISTINCT id) FROM raw_providers
UNION ALL SELECT 'dim_payers', count(*), count(*) FILTER (WHERE id IS NULL), count(id) - count(DISTINCT id), count(DISTINCT id) FROM raw_payers
UNION ALL SELECT 'dim_organizations', count(*), count(*) FILTER (WHERE id IS NULL), count(id) - count(DISTINCT id), count(DISTINCT id) FROM raw_organizations
UNION ALL SELECT 'fact_encounters', count(*), count(*) FILTER (WHERE id IS NULL), count(id) - count(DISTINCT id), count(DISTINCT id) FROM raw_encounters
UNION ALL SELECT 'fact_diagnoses', count(*), 0, 0, count(*) FROM raw_conditions
UNION ALL SELECT 'fact_prescriptions', count(*), 0, 0, count(*) FROM raw_medications
UNION ALL SELECT 'fact_allergies', count(*), 0, 0, count(*) FROM raw_allergies
UNION ALL SELECT 'fact_lab_results', count(*), 0, 0, count(*) FROM raw_observations
