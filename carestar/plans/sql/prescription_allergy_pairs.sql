-- prescription_allergy_pairs: expected result in DuckDB SQL over the raw export tables.
WITH
fact_prescriptions AS (
    SELECT md5(patient) AS patient_key, NULLIF(encounter, '') AS encounter_key, NULLIF(payer, '') AS payer_key,
           code AS medication_code, description AS medication_name, CASE WHEN regexp_matches(start, '^\d{4}-\d{2}-\d{2}') THEN TRY_CAST(substr(start, 1, 10) AS DATE) END AS prescription_start_date,
           CASE WHEN regexp_matches(stop, '^\d{4}-\d{2}-\d{2}') THEN TRY_CAST(substr(stop, 1, 10) AS DATE) END AS prescription_end_date, CASE WHEN regexp_matches(totalcost, '^[+-]?(\d+\.?\d*|\.\d+)$') THEN TRY_CAST(totalcost AS DECIMAL(12,2)) END AS total_cost FROM raw_medications),
fact_allergies AS (
    SELECT md5(patient) AS patient_key, NULLIF(encounter, '') AS encounter_key, code AS allergy_code,
           description AS allergy_description, CASE WHEN regexp_matches(start, '^\d{4}-\d{2}-\d{2}') THEN TRY_CAST(substr(start, 1, 10) AS DATE) END AS allergy_start_date FROM raw_allergies)
SELECT r.patient_key, r.n AS prescriptions, COALESCE(a.n, 0) AS allergies,
  CASE WHEN a.n > 0 THEN r.n * a.n ELSE r.n END AS pairs
FROM (SELECT patient_key, COUNT(*) AS n FROM fact_prescriptions WHERE patient_key IS NOT NULL GROUP BY 1) r
LEFT JOIN (SELECT patient_key, COUNT(*) AS n FROM fact_allergies WHERE patient_key IS NOT NULL GROUP BY 1) a ON r.patient_key = a.patient_key
