-- stream_prescription_allergy_alerts: expected distinct alert rows of the sink, in DuckDB SQL over the raw export tables.
WITH
fact_prescriptions AS (
    SELECT md5(patient) AS patient_key, description AS medication_name,
           CASE WHEN regexp_matches(start, '^\d{4}-\d{2}-\d{2}') THEN TRY_CAST(substr(start, 1, 10) AS DATE) END AS prescription_start_date
    FROM raw_medications),
fact_allergies AS (
    SELECT md5(patient) AS patient_key,
           NULLIF(CASE WHEN starts_with(trim(lower(description)), 'allergy to ') THEN substr(trim(lower(description)), 12) ELSE trim(lower(description)) END, '') AS allergen,
           CASE WHEN regexp_matches(start, '^\d{4}-\d{2}-\d{2}') THEN TRY_CAST(substr(start, 1, 10) AS DATE) END AS allergy_start_date
    FROM raw_allergies)
SELECT DISTINCT fp.patient_key, fp.medication_name, fp.prescription_start_date, a.allergen
FROM fact_prescriptions fp JOIN fact_allergies a ON fp.patient_key = a.patient_key
WHERE a.allergen IS NOT NULL AND a.allergy_start_date <= fp.prescription_start_date
  AND contains(' ' || lower(fp.medication_name) || ' ', ' ' || a.allergen || ' ')
