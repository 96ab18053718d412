-- fact_lab_results: expected result in DuckDB SQL over the raw export tables.
-- Identical rows are numbered 1..n; the key hashes the row's values as a JSON array with that number.
WITH
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY date, patient, encounter, category, code, description, value, units, type) AS occurrence FROM raw_observations),
keyed AS (
    SELECT *, md5(to_json([date, patient, encounter, category, code, description, value, units, type, CAST(occurrence AS VARCHAR)])) AS row_key FROM numbered)
SELECT row_key AS lab_fact_key,
       md5(patient) AS patient_key,
       NULLIF(encounter, '') AS encounter_key,
       code AS loinc_code,
       description AS lab_description,
       CASE WHEN regexp_matches(value, '^[+-]?(\d+\.?\d*|\.\d+)$') THEN TRY_CAST(value AS DECIMAL(12,2)) END AS numeric_value,
       units AS units,
       CASE WHEN regexp_matches(date, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z?$') THEN TRY_CAST(substr(date, 1, 10) || ' ' || substr(date, 12, 8) AS TIMESTAMP) END AS text_date
FROM keyed
