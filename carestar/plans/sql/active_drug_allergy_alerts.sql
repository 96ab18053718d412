-- active_drug_allergy_alerts: expected result in DuckDB SQL over the raw export tables.
WITH
pat_rows AS (SELECT *, row_number() OVER () AS rn FROM raw_patients),
pat_first AS (SELECT * FROM pat_rows WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY rn) = 1),
pat_typed AS (
    SELECT md5(id) AS patient_key, id AS patient_id, first AS first_name, last AS last_name, gender,
           CASE WHEN regexp_matches(birthdate, '^\d{4}-\d{2}-\d{2}') THEN TRY_CAST(substr(birthdate, 1, 10) AS DATE) END AS birth_date, CASE WHEN regexp_matches(NULLIF(deathdate, ''), '^\d{4}-\d{2}-\d{2}') THEN TRY_CAST(substr(NULLIF(deathdate, ''), 1, 10) AS DATE) END AS death_date, city, state
    FROM pat_first),
dim_patients AS (
    SELECT patient_key, patient_id, first_name, last_name, gender, birth_date, death_date,
           CAST(year(COALESCE(death_date, DATE '2025-02-28')) - year(birth_date) - CASE WHEN month(COALESCE(death_date, DATE '2025-02-28')) * 100 + day(COALESCE(death_date, DATE '2025-02-28')) < month(birth_date) * 100 + day(birth_date) THEN 1 ELSE 0 END AS INTEGER) AS current_or_death_age, city, state
    FROM pat_typed),
fact_prescriptions AS (
    SELECT md5(patient) AS patient_key, NULLIF(encounter, '') AS encounter_key, NULLIF(payer, '') AS payer_key,
           code AS medication_code, description AS medication_name, CASE WHEN regexp_matches(start, '^\d{4}-\d{2}-\d{2}') THEN TRY_CAST(substr(start, 1, 10) AS DATE) END AS prescription_start_date,
           CASE WHEN regexp_matches(stop, '^\d{4}-\d{2}-\d{2}') THEN TRY_CAST(substr(stop, 1, 10) AS DATE) END AS prescription_end_date, CASE WHEN regexp_matches(totalcost, '^[+-]?(\d+\.?\d*|\.\d+)$') THEN TRY_CAST(totalcost AS DECIMAL(12,2)) END AS total_cost FROM raw_medications),
fact_allergies AS (
    SELECT md5(patient) AS patient_key, NULLIF(encounter, '') AS encounter_key, code AS allergy_code,
           description AS allergy_description, CASE WHEN regexp_matches(start, '^\d{4}-\d{2}-\d{2}') THEN TRY_CAST(substr(start, 1, 10) AS DATE) END AS allergy_start_date FROM raw_allergies)
SELECT DISTINCT fp.patient_key, fp.medication_name AS prescribed_medication, fp.prescription_start_date,
       a.allergy_description AS documented_allergy, NULLIF(CASE WHEN starts_with(trim(lower(a.allergy_description)), 'allergy to ') THEN substr(trim(lower(a.allergy_description)), 12) ELSE trim(lower(a.allergy_description)) END, '') AS allergen
FROM fact_prescriptions fp JOIN fact_allergies a ON fp.patient_key = a.patient_key
WHERE fp.patient_key IN (SELECT patient_key FROM dim_patients)
  AND fp.prescription_start_date <= DATE '2020-06-30' AND (fp.prescription_end_date IS NULL OR fp.prescription_end_date >= DATE '2020-06-30')
  AND a.allergy_start_date <= DATE '2020-06-30' AND NULLIF(CASE WHEN starts_with(trim(lower(a.allergy_description)), 'allergy to ') THEN substr(trim(lower(a.allergy_description)), 12) ELSE trim(lower(a.allergy_description)) END, '') IS NOT NULL
  AND contains(' ' || lower(fp.medication_name) || ' ', ' ' || NULLIF(CASE WHEN starts_with(trim(lower(a.allergy_description)), 'allergy to ') THEN substr(trim(lower(a.allergy_description)), 12) ELSE trim(lower(a.allergy_description)) END, '') || ' ')
