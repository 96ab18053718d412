-- encounter_readmissions_30d: expected result in DuckDB SQL over the raw export tables.
WITH
enc_rows AS (SELECT *, row_number() OVER () AS rn FROM raw_encounters),
enc_first AS (SELECT * FROM enc_rows WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY rn) = 1),
fact_encounters AS (
    SELECT md5(id) AS encounter_key, md5(patient) AS patient_key, md5(provider) AS provider_key, md5(payer) AS payer_key,
           encounterclass AS encounter_class,
           CASE WHEN regexp_matches(start, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z?$') THEN TRY_CAST(substr(start, 1, 10) || ' ' || substr(start, 12, 8) AS TIMESTAMP) END AS admitted,
           CASE WHEN regexp_matches(stop, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z?$') THEN TRY_CAST(substr(stop, 1, 10) || ' ' || substr(stop, 12, 8) AS TIMESTAMP) END AS ended
    FROM enc_first),
stays AS (
    SELECT encounter_key, patient_key, provider_key, payer_key, admitted,
           CASE WHEN ended >= admitted THEN ended ELSE admitted END AS discharged
    FROM fact_encounters
    WHERE lower(trim(encounter_class)) = 'inpatient' AND patient_key IS NOT NULL AND admitted IS NOT NULL),
with_next AS (
    SELECT s.*, n.admitted AS next_admitted, n.encounter_key AS next_encounter_key
    FROM stays s LEFT JOIN stays n
      ON n.patient_key = s.patient_key AND n.admitted >= s.discharged AND (n.admitted, n.encounter_key) > (s.admitted, s.encounter_key)
    QUALIFY row_number() OVER (PARTITION BY s.encounter_key ORDER BY n.admitted, n.encounter_key) = 1),
per_group AS (
    SELECT provider_key, payer_key, count(*) AS index_stays,
           count(*) FILTER (WHERE next_admitted BETWEEN discharged AND discharged + INTERVAL 30 DAY) AS readmissions_30d
    FROM with_next GROUP BY provider_key, payer_key),
prv_rows AS (SELECT *, row_number() OVER () AS rn FROM raw_providers),
prv_first AS (SELECT * FROM prv_rows WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY rn) = 1),
pay_rows AS (SELECT *, row_number() OVER () AS rn FROM raw_payers),
pay_first AS (SELECT * FROM pay_rows WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY rn) = 1)
SELECT g.provider_key, pr.name AS provider_name, g.payer_key, pa.name AS payer_name, g.index_stays, g.readmissions_30d,
       CAST(CAST((20000 * g.readmissions_30d + g.index_stays) // (2 * g.index_stays) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(22,2)) AS readmission_rate_pct
FROM per_group g
LEFT JOIN prv_first pr ON md5(pr.id) = g.provider_key
LEFT JOIN pay_first pa ON md5(pa.id) = g.payer_key
