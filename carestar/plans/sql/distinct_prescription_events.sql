-- distinct_prescription_events: expected result in DuckDB SQL over the raw export tables.
WITH
fact_prescriptions AS (
    SELECT md5(patient) AS patient_key, NULLIF(encounter, '') AS encounter_key, NULLIF(payer, '') AS payer_key,
           code AS medication_code, description AS medication_name, CASE WHEN regexp_matches(start, '^\d{4}-\d{2}-\d{2}') THEN TRY_CAST(substr(start, 1, 10) AS DATE) END AS prescription_start_date,
           CASE WHEN regexp_matches(stop, '^\d{4}-\d{2}-\d{2}') THEN TRY_CAST(substr(stop, 1, 10) AS DATE) END AS prescription_end_date, CASE WHEN regexp_matches(totalcost, '^[+-]?(\d+\.?\d*|\.\d+)$') THEN TRY_CAST(totalcost AS DECIMAL(12,2)) END AS total_cost FROM raw_medications)
SELECT patient_key, medication_name, prescription_start_date, COUNT(*) AS source_rows FROM fact_prescriptions GROUP BY ALL
