-- procedure_cost_by_organization: expected result in DuckDB SQL over the raw export tables.
WITH
enc_rows AS (SELECT *, row_number() OVER () AS rn FROM raw_encounters),
enc_first AS (SELECT * FROM enc_rows WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY rn) = 1),
procs AS (
    SELECT md5(patient) AS patient_key, NULLIF(encounter, '') AS encounter_id,
           CASE WHEN regexp_matches(base_cost, '^[+-]?(\d+\.?\d*|\.\d+)$') THEN TRY_CAST(base_cost AS DECIMAL(12,2)) END AS base_cost
    FROM raw_procedures),
linked AS (
    SELECT p.patient_key, p.base_cost, md5(e.organization) AS organization_key
    FROM procs p LEFT JOIN enc_first e ON e.id = p.encounter_id),
per_org AS (
    SELECT organization_key, count(*) AS procedures, count(DISTINCT patient_key) AS patients,
           sum(base_cost) AS total, count(base_cost) AS costed
    FROM linked GROUP BY organization_key),
org_rows AS (SELECT *, row_number() OVER () AS rn FROM raw_organizations),
dim_organizations AS (
    SELECT md5(id) AS organization_key, name AS organization_name FROM org_rows WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY rn) = 1),
joined AS (
    SELECT COALESCE(o.organization_key, g.organization_key) AS organization_key, o.organization_name,
           g.procedures, g.patients, g.total, g.costed, CAST(g.total * 100 AS HUGEINT) AS n, CAST(g.costed * 100 AS HUGEINT) AS d
    FROM dim_organizations o FULL JOIN per_org g ON o.organization_key = g.organization_key)
SELECT organization_key,
       CASE WHEN organization_key IS NULL THEN 'Unlinked' ELSE organization_name END AS organization_name,
       COALESCE(procedures, 0) AS procedures, COALESCE(patients, 0) AS patients,
       CAST(COALESCE(total, 0) AS DECIMAL(22,2)) AS total_base_cost,
       CASE WHEN d <> 0 THEN CAST(CAST((CASE WHEN n < 0 THEN -1 ELSE 1 END) * ((2 * abs(n) * 100 + abs(d)) // (2 * abs(d))) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(22,2)) END AS avg_base_cost
FROM joined
