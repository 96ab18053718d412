-- elevated_bp_readings: expected result in DuckDB SQL over the raw export tables.
WITH
fact_lab_results AS (
    SELECT md5(patient) AS patient_key, NULLIF(encounter, '') AS encounter_key, code AS loinc_code,
           description AS lab_description, CASE WHEN regexp_matches(value, '^[+-]?(\d+\.?\d*|\.\d+)$') THEN TRY_CAST(value AS DECIMAL(12,2)) END AS numeric_value, units, CASE WHEN regexp_matches(date, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z?$') THEN TRY_CAST(substr(date, 1, 10) || ' ' || substr(date, 12, 8) AS TIMESTAMP) END AS text_date
    FROM raw_observations)
SELECT patient_key, loinc_code, numeric_value, text_date FROM fact_lab_results
WHERE (loinc_code = '8480-6' AND numeric_value >= 140) OR (loinc_code = '8462-4' AND numeric_value >= 90)
