-- monthly_encounter_trend: expected result in DuckDB SQL over the raw export tables.
WITH
enc_rows AS (SELECT *, row_number() OVER () AS rn FROM raw_encounters),
enc_first AS (SELECT * FROM enc_rows WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY rn) = 1),
fact_encounters AS (
    SELECT md5(id) AS encounter_key, md5(patient) AS patient_key,
           CASE WHEN lower(trim(encounterclass)) IN ('wellness', 'ambulatory', 'outpatient', 'inpatient', 'emergency', 'urgentcare')
                THEN lower(trim(encounterclass)) ELSE 'unknown' END AS encounter_class,
           CASE WHEN regexp_matches(start, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z?$') THEN TRY_CAST(substr(start, 1, 10) || ' ' || substr(start, 12, 8) AS TIMESTAMP) END AS started,
           CASE WHEN regexp_matches(total_claim_cost, '^[+-]?(\d+\.?\d*|\.\d+)$') THEN TRY_CAST(total_claim_cost AS DECIMAL(12,2)) END AS billed,
           CASE WHEN regexp_matches(payer_coverage, '^[+-]?(\d+\.?\d*|\.\d+)$') THEN TRY_CAST(payer_coverage AS DECIMAL(12,2)) END AS covered
    FROM enc_first),
per AS (
    SELECT CAST(date_trunc('month', started) AS DATE) AS month, encounter_class, count(encounter_key) AS visits,
           count(DISTINCT patient_key) AS patients, sum(billed) AS billed_amount, sum(covered) AS covered_amount
    FROM fact_encounters WHERE started IS NOT NULL GROUP BY 1, 2),
ratio AS (SELECT *, CAST(covered_amount * 100 AS HUGEINT) * 100 AS n, CAST(billed_amount * 100 AS HUGEINT) AS d FROM per)
SELECT month, encounter_class, visits, patients, CAST(billed_amount AS DECIMAL(22,2)) AS billed_amount,
       CAST(covered_amount AS DECIMAL(22,2)) AS covered_amount,
       CASE WHEN d <> 0 THEN CAST(CAST((CASE WHEN (n < 0) <> (d < 0) THEN -1 ELSE 1 END) * ((2 * abs(n) * 100 + abs(d)) // (2 * abs(d))) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(22,2)) END AS coverage_pct
FROM ratio
