-- stream_hourly_vital_counts: expected final content of the hourly count sink, in DuckDB SQL over the raw export tables.
WITH
vitals AS (
    SELECT code,
           CASE WHEN regexp_matches(date, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z?$') THEN TRY_CAST(substr(date, 1, 10) || ' ' || substr(date, 12, 8) AS TIMESTAMP) END AS reading_time,
           CASE WHEN regexp_matches(value, '^[+-]?(\d+\.?\d*|\.\d+)$') THEN TRY_CAST(value AS DECIMAL(12,2)) END AS value
    FROM raw_observations WHERE category = 'vital-signs')
SELECT date_trunc('hour', reading_time) AS window_start, code, count(*) AS readings, count(value) AS numeric_readings, max(value) AS max_value
FROM vitals WHERE reading_time IS NOT NULL
GROUP BY date_trunc('hour', reading_time), code
