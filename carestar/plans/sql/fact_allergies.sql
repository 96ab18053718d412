-- fact_allergies: expected result in DuckDB SQL over the raw export tables.
-- Identical rows are numbered 1..n; the key hashes the row's values as a JSON array with that number.
WITH
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY start, stop, patient, encounter, code, description) AS occurrence FROM raw_allergies),
keyed AS (
    SELECT *, md5(to_json([start, stop, patient, encounter, code, description, CAST(occurrence AS VARCHAR)])) AS row_key FROM numbered)
SELECT row_key AS allergy_fact_key,
       md5(patient) AS patient_key,
       NULLIF(encounter, '') AS encounter_key,
       code AS allergy_code,
       description AS allergy_description,
       CASE WHEN regexp_matches(start, '^\d{4}-\d{2}-\d{2}') THEN TRY_CAST(substr(start, 1, 10) AS DATE) END AS allergy_start_date
FROM keyed
