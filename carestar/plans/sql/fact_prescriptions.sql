-- fact_prescriptions: expected result in DuckDB SQL over the raw export tables.
-- Identical rows are numbered 1..n; the key hashes the row's values as a JSON array with that number.
WITH
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY start, stop, patient, payer, encounter, code, description, base_cost, payer_coverage, dispenses, totalcost, reasoncode, reasondescription) AS occurrence FROM raw_medications),
keyed AS (
    SELECT *, md5(to_json([start, stop, patient, payer, encounter, code, description, base_cost, payer_coverage, dispenses, totalcost, reasoncode, reasondescription, CAST(occurrence AS VARCHAR)])) AS row_key FROM numbered)
SELECT row_key AS prescription_fact_key,
       md5(patient) AS patient_key,
       NULLIF(encounter, '') AS encounter_key,
       NULLIF(payer, '') AS payer_key,
       code AS medication_code,
       description AS medication_name,
       CASE WHEN regexp_matches(start, '^\d{4}-\d{2}-\d{2}') THEN TRY_CAST(substr(start, 1, 10) AS DATE) END AS prescription_start_date,
       CASE WHEN regexp_matches(stop, '^\d{4}-\d{2}-\d{2}') THEN TRY_CAST(substr(stop, 1, 10) AS DATE) END AS prescription_end_date,
       CASE WHEN regexp_matches(totalcost, '^[+-]?(\d+\.?\d*|\.\d+)$') THEN TRY_CAST(totalcost AS DECIMAL(12,2)) END AS total_cost
FROM keyed
