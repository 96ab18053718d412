-- stream_elevated_bp_alerts: expected final content of the alert sink, in DuckDB SQL over the raw export tables.
WITH
readings AS (
    SELECT patient AS patient_id, encounter AS encounter_id, code,
           CASE WHEN regexp_matches(value, '^[+-]?(\d+\.?\d*|\.\d+)$') THEN TRY_CAST(value AS DECIMAL(12,2)) END AS value,
           CASE WHEN regexp_matches(date, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z?$') THEN TRY_CAST(substr(date, 1, 10) || ' ' || substr(date, 12, 8) AS TIMESTAMP) END AS reading_time
    FROM raw_observations)
SELECT patient_id, encounter_id, code, value, reading_time FROM readings
WHERE (code = '8480-6' AND value >= 140) OR (code = '8462-4' AND value >= 90)
