-- prescription_cost_by_payer: expected result in DuckDB SQL over the raw export tables.
WITH
pay_rows AS (SELECT *, row_number() OVER () AS rn FROM raw_payers),
pay_first AS (SELECT * FROM pay_rows WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY rn) = 1),
dim_payers AS (SELECT md5(id) AS payer_key, id AS payer_id, name AS payer_name, city, state_headquartered AS state FROM pay_first),
fact_prescriptions AS (
    SELECT md5(patient) AS patient_key, NULLIF(encounter, '') AS encounter_key, NULLIF(payer, '') AS payer_key,
           code AS medication_code, description AS medication_name, CASE WHEN regexp_matches(start, '^\d{4}-\d{2}-\d{2}') THEN TRY_CAST(substr(start, 1, 10) AS DATE) END AS prescription_start_date,
           CASE WHEN regexp_matches(stop, '^\d{4}-\d{2}-\d{2}') THEN TRY_CAST(substr(stop, 1, 10) AS DATE) END AS prescription_end_date, CASE WHEN regexp_matches(totalcost, '^[+-]?(\d+\.?\d*|\.\d+)$') THEN TRY_CAST(totalcost AS DECIMAL(12,2)) END AS total_cost FROM raw_medications),
m AS (SELECT fp.*, dp.payer_id AS pid FROM fact_prescriptions fp LEFT JOIN dim_payers dp ON fp.payer_key = dp.payer_id),
agg AS (SELECT pid, COUNT(*) AS n, SUM(total_cost) AS cost, COUNT(DISTINCT patient_key) AS pats FROM m GROUP BY pid),
listed AS (SELECT payer_id, payer_name FROM dim_payers UNION ALL SELECT NULL, NULL)
SELECT l.payer_id, l.payer_name, CAST(COALESCE(a.n, 0) AS BIGINT) AS prescriptions,
  CAST(a.cost AS DECIMAL(22,2)) AS total_cost, CAST(COALESCE(a.pats, 0) AS BIGINT) AS patients
FROM listed l LEFT JOIN agg a ON l.payer_id IS NOT DISTINCT FROM a.pid
