-- encounter_duration_minutes: expected result in DuckDB SQL over the raw export tables.
WITH
enc_rows AS (SELECT *, row_number() OVER () AS rn FROM raw_encounters),
enc_first AS (SELECT * FROM enc_rows WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY rn) = 1),
fact_encounters AS (
    SELECT md5(id) AS encounter_key, md5(patient) AS patient_key, md5(provider) AS provider_key, md5(payer) AS payer_key,
           md5(organization) AS organization_key, encounterclass AS encounter_class,
           CASE WHEN regexp_matches(start, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z?$') THEN TRY_CAST(substr(start, 1, 10) || ' ' || substr(start, 12, 8) AS TIMESTAMP) END AS encounter_start_timestamp, CASE WHEN regexp_matches(stop, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z?$') THEN TRY_CAST(substr(stop, 1, 10) || ' ' || substr(stop, 12, 8) AS TIMESTAMP) END AS encounter_end_timestamp,
           CASE WHEN regexp_matches(total_claim_cost, '^[+-]?(\d+\.?\d*|\.\d+)$') THEN TRY_CAST(total_claim_cost AS DECIMAL(12,2)) END AS total_claim_cost, CASE WHEN regexp_matches(payer_coverage, '^[+-]?(\d+\.?\d*|\.\d+)$') THEN TRY_CAST(payer_coverage AS DECIMAL(12,2)) END AS insurance_covered_amount,
           CAST(CASE WHEN regexp_matches(total_claim_cost, '^[+-]?(\d+\.?\d*|\.\d+)$') THEN TRY_CAST(total_claim_cost AS DECIMAL(12,2)) END - CASE WHEN regexp_matches(payer_coverage, '^[+-]?(\d+\.?\d*|\.\d+)$') THEN TRY_CAST(payer_coverage AS DECIMAL(12,2)) END AS DECIMAL(12,2)) AS patient_out_of_pocket_cost
    FROM enc_first)
SELECT encounter_key, encounter_class,
  CASE WHEN (60000000) <> 0 THEN CAST(CAST((CASE WHEN ((epoch_us(encounter_end_timestamp) - epoch_us(encounter_start_timestamp)) < 0) <> ((60000000) < 0) THEN -1 ELSE 1 END) * ((2 * abs(CAST(epoch_us(encounter_end_timestamp) - epoch_us(encounter_start_timestamp) AS HUGEINT)) * 10000 + abs(CAST(60000000 AS HUGEINT))) // (2 * abs(CAST(60000000 AS HUGEINT)))) AS DECIMAL(38,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(20,4)) END AS duration_minutes FROM fact_encounters
