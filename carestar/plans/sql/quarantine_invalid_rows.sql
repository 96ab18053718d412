-- quarantine_invalid_rows: expected result in DuckDB SQL over the raw export tables.
-- Row positions are 0-based in file row order.
WITH
patients_rows AS (SELECT *, row_number() OVER () - 1 AS row_position FROM raw_patients),
providers_rows AS (SELECT *, row_number() OVER () - 1 AS row_position FROM raw_providers),
payers_rows AS (SELECT *, row_number() OVER () - 1 AS row_position FROM raw_payers),
organizations_rows AS (SELECT *, row_number() OVER () - 1 AS row_position FROM raw_organizations),
encounters_rows AS (SELECT *, row_number() OVER () - 1 AS row_position FROM raw_encounters),
conditions_rows AS (SELECT *, row_number() OVER () - 1 AS row_position FROM raw_conditions),
medications_rows AS (SELECT *, row_number() OVER () - 1 AS row_position FROM raw_medications),
allergies_rows AS (SELECT *, row_number() OVER () - 1 AS row_position FROM raw_allergies),
observations_rows AS (SELECT *, row_number() OVER () - 1 AS row_position FROM raw_observations)
SELECT 'patients' AS table_name, row_position, 'id' AS "column", 'null_id' AS problem, CAST(NULL AS VARCHAR) AS raw_value FROM patients_rows WHERE id IS NULL
UNION ALL
SELECT 'providers' AS table_name, row_position, 'id' AS "column", 'null_id' AS problem, CAST(NULL AS VARCHAR) AS raw_value FROM providers_rows WHERE id IS NULL
UNION ALL
SELECT 'payers' AS table_name, row_position, 'id' AS "column", 'null_id' AS problem, CAST(NULL AS VARCHAR) AS raw_value FROM payers_rows WHERE id IS NULL
UNION ALL
SELECT 'organizations' AS table_name, row_position, 'id' AS "column", 'null_id' AS problem, CAST(NULL AS VARCHAR) AS raw_value FROM organizations_rows WHERE id IS NULL
UNION ALL
SELECT 'encounters' AS table_name, row_position, 'id' AS "column", 'null_id' AS problem, CAST(NULL AS VARCHAR) AS raw_value FROM encounters_rows WHERE id IS NULL
UNION ALL
SELECT 'patients', row_position, 'birthdate', 'unparseable', birthdate FROM patients_rows WHERE birthdate IS NOT NULL AND birthdate <> '' AND (CASE WHEN regexp_matches(birthdate, '^\d{4}-\d{2}-\d{2}') THEN TRY_CAST(substr(birthdate, 1, 10) AS DATE) END) IS NULL
UNION ALL
SELECT 'patients', row_position, 'deathdate', 'unparseable', deathdate FROM patients_rows WHERE deathdate IS NOT NULL AND deathdate <> '' AND (CASE WHEN regexp_matches(deathdate, '^\d{4}-\d{2}-\d{2}') THEN TRY_CAST(substr(deathdate, 1, 10) AS DATE) END) IS NULL
UNION ALL
SELECT 'conditions', row_position, 'start', 'unparseable', start FROM conditions_rows WHERE start IS NOT NULL AND start <> '' AND (CASE WHEN regexp_matches(start, '^\d{4}-\d{2}-\d{2}') THEN TRY_CAST(substr(start, 1, 10) AS DATE) END) IS NULL
UNION ALL
SELECT 'allergies', row_position, 'start', 'unparseable', start FROM allergies_rows WHERE start IS NOT NULL AND start <> '' AND (CASE WHEN regexp_matches(start, '^\d{4}-\d{2}-\d{2}') THEN TRY_CAST(substr(start, 1, 10) AS DATE) END) IS NULL
UNION ALL
SELECT 'medications', row_position, 'start', 'unparseable', start FROM medications_rows WHERE start IS NOT NULL AND start <> '' AND (CASE WHEN regexp_matches(start, '^\d{4}-\d{2}-\d{2}') THEN TRY_CAST(substr(start, 1, 10) AS DATE) END) IS NULL
UNION ALL
SELECT 'medications', row_position, 'stop', 'unparseable', stop FROM medications_rows WHERE stop IS NOT NULL AND stop <> '' AND (CASE WHEN regexp_matches(stop, '^\d{4}-\d{2}-\d{2}') THEN TRY_CAST(substr(stop, 1, 10) AS DATE) END) IS NULL
UNION ALL
SELECT 'encounters', row_position, 'start', 'unparseable', start FROM encounters_rows WHERE start IS NOT NULL AND start <> '' AND (CASE WHEN regexp_matches(start, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z?$') THEN TRY_CAST(substr(start, 1, 10) || ' ' || substr(start, 12, 8) AS TIMESTAMP) END) IS NULL
UNION ALL
SELECT 'encounters', row_position, 'stop', 'unparseable', stop FROM encounters_rows WHERE stop IS NOT NULL AND stop <> '' AND (CASE WHEN regexp_matches(stop, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z?$') THEN TRY_CAST(substr(stop, 1, 10) || ' ' || substr(stop, 12, 8) AS TIMESTAMP) END) IS NULL
UNION ALL
SELECT 'observations', row_position, 'date', 'unparseable', date FROM observations_rows WHERE date IS NOT NULL AND date <> '' AND (CASE WHEN regexp_matches(date, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z?$') THEN TRY_CAST(substr(date, 1, 10) || ' ' || substr(date, 12, 8) AS TIMESTAMP) END) IS NULL
UNION ALL
SELECT 'encounters', row_position, 'total_claim_cost', 'unparseable', total_claim_cost FROM encounters_rows WHERE total_claim_cost IS NOT NULL AND total_claim_cost <> '' AND (CASE WHEN regexp_matches(total_claim_cost, '^[+-]?(\d+\.?\d*|\.\d+)$') THEN TRY_CAST(total_claim_cost AS DECIMAL(12,2)) END) IS NULL
UNION ALL
SELECT 'encounters', row_position, 'payer_coverage', 'unparseable', payer_coverage FROM encounters_rows WHERE payer_coverage IS NOT NULL AND payer_coverage <> '' AND (CASE WHEN regexp_matches(payer_coverage, '^[+-]?(\d+\.?\d*|\.\d+)$') THEN TRY_CAST(payer_coverage AS DECIMAL(12,2)) END) IS NULL
UNION ALL
SELECT 'medications', row_position, 'totalcost', 'unparseable', totalcost FROM medications_rows WHERE totalcost IS NOT NULL AND totalcost <> '' AND (CASE WHEN regexp_matches(totalcost, '^[+-]?(\d+\.?\d*|\.\d+)$') THEN TRY_CAST(totalcost AS DECIMAL(12,2)) END) IS NULL
UNION ALL
SELECT 'observations', row_position, 'value', 'unparseable', value FROM observations_rows WHERE value IS NOT NULL AND value <> '' AND (CASE WHEN regexp_matches(value, '^[+-]?(\d+\.?\d*|\.\d+)$') THEN TRY_CAST(value AS DECIMAL(12,2)) END) IS NULL AND type = 'numeric'
