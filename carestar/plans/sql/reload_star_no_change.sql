-- reload_star_no_change: expected result of loading the star twice, in DuckDB SQL over the raw export tables.
-- The second load adds and changes nothing, so both counts are those of one load.
SELECT 'dim_patients' AS table_name, count(DISTINCT id) AS rows_after_first, count(DISTINCT id) AS rows_after_second, true AS unchanged FROM raw_patients
UNION ALL SELECT 'dim_providers', count(DISTINCT id), count(DISTINCT id), true FROM raw_providers
UNION ALL SELECT 'dim_payers', count(DISTINCT id), count(DISTINCT id), true FROM raw_payers
UNION ALL SELECT 'dim_organizations', count(DISTINCT id), count(DISTINCT id), true FROM raw_organizations
UNION ALL SELECT 'fact_encounters', count(DISTINCT id), count(DISTINCT id), true FROM raw_encounters
UNION ALL SELECT 'fact_diagnoses', count(*), count(*), true FROM raw_conditions
UNION ALL SELECT 'fact_prescriptions', count(*), count(*), true FROM raw_medications
UNION ALL SELECT 'fact_allergies', count(*), count(*), true FROM raw_allergies
UNION ALL SELECT 'fact_lab_results', count(*), count(*), true FROM raw_observations
