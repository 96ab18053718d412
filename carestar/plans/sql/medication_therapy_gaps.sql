-- medication_therapy_gaps: expected result in DuckDB SQL over the raw export tables.
WITH
periods AS (
    SELECT DISTINCT md5(patient) AS patient_key, description AS medication_name,
           CASE WHEN regexp_matches(start, '^\d{4}-\d{2}-\d{2}') THEN TRY_CAST(substr(start, 1, 10) AS DATE) END AS started,
           CASE WHEN regexp_matches(stop, '^\d{4}-\d{2}-\d{2}') THEN TRY_CAST(substr(stop, 1, 10) AS DATE) END AS ended
    FROM raw_medications),
ordered AS (
    SELECT DISTINCT patient_key, medication_name, started AS next_start,
           (SELECT max(coalesce(e.ended, DATE '9999-12-31')) FROM periods e WHERE e.patient_key = p.patient_key
            AND e.medication_name = p.medication_name AND e.started < p.started) AS ended
    FROM periods p WHERE patient_key IS NOT NULL AND medication_name IS NOT NULL AND started IS NOT NULL)
SELECT patient_key, medication_name, ended AS previous_end, next_start, CAST(next_start - ended AS INTEGER) AS gap_days
FROM ordered
WHERE ended IS NOT NULL AND next_start IS NOT NULL AND next_start - ended > 30
