-- encounter_class_throughput: expected result in DuckDB SQL over the raw export tables.
WITH
prv_rows AS (SELECT *, row_number() OVER () AS rn FROM raw_providers),
prv_first AS (SELECT * FROM prv_rows WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY rn) = 1),
dim_providers AS (SELECT md5(id) AS provider_key, id AS provider_id, name AS provider_name, specialty, city, state FROM prv_first),
enc_rows AS (SELECT *, row_number() OVER () AS rn FROM raw_encounters),
enc_first AS (SELECT * FROM enc_rows WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY rn) = 1),
fact_encounters AS (
    SELECT md5(id) AS encounter_key, md5(patient) AS patient_key, md5(provider) AS provider_key, md5(payer) AS payer_key,
           md5(organization) AS organization_key, encounterclass AS encounter_class,
           CASE WHEN regexp_matches(start, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z?$') THEN TRY_CAST(substr(start, 1, 10) || ' ' || substr(start, 12, 8) AS TIMESTAMP) END AS encounter_start_timestamp, CASE WHEN regexp_matches(stop, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z?$') THEN TRY_CAST(substr(stop, 1, 10) || ' ' || substr(stop, 12, 8) AS TIMESTAMP) END AS encounter_end_timestamp,
           CASE WHEN regexp_matches(total_claim_cost, '^[+-]?(\d+\.?\d*|\.\d+)$') THEN TRY_CAST(total_claim_cost AS DECIMAL(12,2)) END AS total_claim_cost, CASE WHEN regexp_matches(payer_coverage, '^[+-]?(\d+\.?\d*|\.\d+)$') THEN TRY_CAST(payer_coverage AS DECIMAL(12,2)) END AS insurance_covered_amount,
           CAST(CASE WHEN regexp_matches(total_claim_cost, '^[+-]?(\d+\.?\d*|\.\d+)$') THEN TRY_CAST(total_claim_cost AS DECIMAL(12,2)) END - CASE WHEN regexp_matches(payer_coverage, '^[+-]?(\d+\.?\d*|\.\d+)$') THEN TRY_CAST(payer_coverage AS DECIMAL(12,2)) END AS DECIMAL(12,2)) AS patient_out_of_pocket_cost
    FROM enc_first)
SELECT COALESCE(fe.encounter_class, 'Unassigned') AS encounter_class, 
    COUNT(fe.encounter_key) AS total_encounters,
    COUNT(DISTINCT fe.patient_key) AS unique_patients_treated,
    CASE WHEN (COUNT(epoch_us(fe.encounter_end_timestamp) - epoch_us(fe.encounter_start_timestamp)) * 60000000) <> 0 THEN CAST(CAST((CASE WHEN ((SUM(epoch_us(fe.encounter_end_timestamp) - epoch_us(fe.encounter_start_timestamp))) < 0) <> ((COUNT(epoch_us(fe.encounter_end_timestamp) - epoch_us(fe.encounter_start_timestamp)) * 60000000) < 0) THEN -1 ELSE 1 END) * ((2 * abs(CAST(SUM(epoch_us(fe.encounter_end_timestamp) - epoch_us(fe.encounter_start_timestamp)) AS HUGEINT)) * 100 + abs(CAST(COUNT(epoch_us(fe.encounter_end_timestamp) - epoch_us(fe.encounter_start_timestamp)) * 60000000 AS HUGEINT))) // (2 * abs(CAST(COUNT(epoch_us(fe.encounter_end_timestamp) - epoch_us(fe.encounter_start_timestamp)) * 60000000 AS HUGEINT)))) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(22,2)) END AS avg_encounter_duration_minutes,
    CAST(COALESCE(SUM(fe.total_claim_cost), 0) AS DECIMAL(22,2)) AS total_revenue_generated
FROM fact_encounters fe WHERE fe.provider_key IN (SELECT provider_key FROM dim_providers) GROUP BY fe.encounter_class
