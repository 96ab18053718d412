-- conform_event_fact_keys: expected result in DuckDB SQL over the raw export tables.
WITH
enc_rows AS (SELECT *, row_number() OVER () AS rn FROM raw_encounters),
enc_first AS (SELECT * FROM enc_rows WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY rn) = 1),
fact_encounters AS (
    SELECT md5(id) AS encounter_key, md5(patient) AS patient_key, md5(provider) AS provider_key, md5(payer) AS payer_key,
           md5(organization) AS organization_key, encounterclass AS encounter_class,
           CASE WHEN regexp_matches(start, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z?$') THEN TRY_CAST(substr(start, 1, 10) || ' ' || substr(start, 12, 8) AS TIMESTAMP) END AS encounter_start_timestamp, CASE WHEN regexp_matches(stop, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z?$') THEN TRY_CAST(substr(stop, 1, 10) || ' ' || substr(stop, 12, 8) AS TIMESTAMP) END AS encounter_end_timestamp,
           CASE WHEN regexp_matches(total_claim_cost, '^[+-]?(\d+\.?\d*|\.\d+)$') THEN TRY_CAST(total_claim_cost AS DECIMAL(12,2)) END AS total_claim_cost, CASE WHEN regexp_matches(payer_coverage, '^[+-]?(\d+\.?\d*|\.\d+)$') THEN TRY_CAST(payer_coverage AS DECIMAL(12,2)) END AS insurance_covered_amount,
           CAST(CASE WHEN regexp_matches(total_claim_cost, '^[+-]?(\d+\.?\d*|\.\d+)$') THEN TRY_CAST(total_claim_cost AS DECIMAL(12,2)) END - CASE WHEN regexp_matches(payer_coverage, '^[+-]?(\d+\.?\d*|\.\d+)$') THEN TRY_CAST(payer_coverage AS DECIMAL(12,2)) END AS DECIMAL(12,2)) AS patient_out_of_pocket_cost
    FROM enc_first),
ev AS (
  SELECT 'fact_diagnoses' AS fact_table, md5(patient) AS patient_key, md5(NULLIF(encounter, '')) AS encounter_key, CAST(NULL AS VARCHAR) AS payer_key, CASE WHEN regexp_matches(start, '^\d{4}-\d{2}-\d{2}') THEN TRY_CAST(substr(start, 1, 10) AS DATE) END AS event_date FROM raw_conditions
  UNION ALL SELECT 'fact_prescriptions', md5(patient), md5(NULLIF(encounter, '')), md5(NULLIF(payer, '')), CASE WHEN regexp_matches(start, '^\d{4}-\d{2}-\d{2}') THEN TRY_CAST(substr(start, 1, 10) AS DATE) END FROM raw_medications
  UNION ALL SELECT 'fact_allergies', md5(patient), md5(NULLIF(encounter, '')), NULL, CASE WHEN regexp_matches(start, '^\d{4}-\d{2}-\d{2}') THEN TRY_CAST(substr(start, 1, 10) AS DATE) END FROM raw_allergies
  UNION ALL SELECT 'fact_lab_results', md5(patient), md5(NULLIF(encounter, '')), NULL, CASE WHEN regexp_matches(date, '^\d{4}-\d{2}-\d{2}') THEN TRY_CAST(substr(date, 1, 10) AS DATE) END FROM raw_observations)
SELECT ev.*, COALESCE(ev.encounter_key IN (SELECT encounter_key FROM fact_encounters), false) AS encounter_found FROM ev
