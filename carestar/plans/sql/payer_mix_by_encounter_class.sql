-- payer_mix_by_encounter_class: expected result in DuckDB SQL over the raw export tables.
WITH
enc_rows AS (SELECT *, row_number() OVER () AS rn FROM raw_encounters),
enc_first AS (SELECT * FROM enc_rows WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY rn) = 1),
fact_encounters AS (
    SELECT md5(id) AS encounter_key, md5(payer) AS payer_key,
           CASE WHEN lower(trim(encounterclass)) IN ('wellness', 'ambulatory', 'outpatient', 'inpatient', 'emergency', 'urgentcare')
                THEN lower(trim(encounterclass)) ELSE 'unknown' END AS encounter_class,
           CASE WHEN regexp_matches(total_claim_cost, '^[+-]?(\d+\.?\d*|\.\d+)$') THEN TRY_CAST(total_claim_cost AS DECIMAL(12,2)) END AS total_claim_cost
    FROM enc_first),
per AS (
    SELECT encounter_class, payer_key, count(encounter_key) AS visits, sum(total_claim_cost) AS billed_amount
    FROM fact_encounters GROUP BY encounter_class, payer_key),
shares AS (
    SELECT *, visits * 100 AS vn, sum(visits) OVER (PARTITION BY encounter_class) AS vd,
           CAST(billed_amount * 100 AS HUGEINT) * 100 AS bn, CAST(sum(billed_amount) OVER (PARTITION BY encounter_class) * 100 AS HUGEINT) AS bd
    FROM per),
pay_rows AS (SELECT *, row_number() OVER () AS rn FROM raw_payers),
pay_first AS (SELECT * FROM pay_rows WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY rn) = 1)
SELECT s.encounter_class, s.payer_key, p.name AS payer_name, s.visits, CAST(s.billed_amount AS DECIMAL(22,2)) AS billed_amount,
       CASE WHEN vd <> 0 THEN CAST(CAST((2 * vn * 100 + vd) // (2 * vd) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(22,2)) END AS visit_share_pct,
       CASE WHEN bd <> 0 THEN CAST(CAST((CASE WHEN (bn < 0) <> (bd < 0) THEN -1 ELSE 1 END) * ((2 * abs(bn) * 100 + abs(bd)) // (2 * abs(bd))) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(22,2)) END AS billed_share_pct
FROM shares s LEFT JOIN pay_first p ON md5(p.id) = s.payer_key
