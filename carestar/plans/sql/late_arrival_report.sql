-- late_arrival_report: expected result in DuckDB SQL over the raw export tables.
-- Each table is walked in file row order; a row is late when its event time is before the latest earlier one.
WITH
encounters_walk AS (
    SELECT 'encounters' AS table_name, t, max(t) OVER (ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
    FROM (SELECT row_number() OVER () AS rn, CASE WHEN regexp_matches(start, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z?$') THEN TRY_CAST(substr(start, 1, 10) || ' ' || substr(start, 12, 8) AS TIMESTAMP) WHEN regexp_matches(start, '^\d{4}-\d{2}-\d{2}$') THEN CAST(TRY_CAST(start AS DATE) AS TIMESTAMP) END AS t FROM raw_encounters)),
conditions_walk AS (
    SELECT 'conditions' AS table_name, t, max(t) OVER (ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
    FROM (SELECT row_number() OVER () AS rn, CASE WHEN regexp_matches(start, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z?$') THEN TRY_CAST(substr(start, 1, 10) || ' ' || substr(start, 12, 8) AS TIMESTAMP) WHEN regexp_matches(start, '^\d{4}-\d{2}-\d{2}$') THEN CAST(TRY_CAST(start AS DATE) AS TIMESTAMP) END AS t FROM raw_conditions)),
medications_walk AS (
    SELECT 'medications' AS table_name, t, max(t) OVER (ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
    FROM (SELECT row_number() OVER () AS rn, CASE WHEN regexp_matches(start, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z?$') THEN TRY_CAST(substr(start, 1, 10) || ' ' || substr(start, 12, 8) AS TIMESTAMP) WHEN regexp_matches(start, '^\d{4}-\d{2}-\d{2}$') THEN CAST(TRY_CAST(start AS DATE) AS TIMESTAMP) END AS t FROM raw_medications)),
allergies_walk AS (
    SELECT 'allergies' AS table_name, t, max(t) OVER (ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
    FROM (SELECT row_number() OVER () AS rn, CASE WHEN regexp_matches(start, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z?$') THEN TRY_CAST(substr(start, 1, 10) || ' ' || substr(start, 12, 8) AS TIMESTAMP) WHEN regexp_matches(start, '^\d{4}-\d{2}-\d{2}$') THEN CAST(TRY_CAST(start AS DATE) AS TIMESTAMP) END AS t FROM raw_allergies)),
observations_walk AS (
    SELECT 'observations' AS table_name, t, max(t) OVER (ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
    FROM (SELECT row_number() OVER () AS rn, CASE WHEN regexp_matches(date, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z?$') THEN TRY_CAST(substr(date, 1, 10) || ' ' || substr(date, 12, 8) AS TIMESTAMP) WHEN regexp_matches(date, '^\d{4}-\d{2}-\d{2}$') THEN CAST(TRY_CAST(date AS DATE) AS TIMESTAMP) END AS t FROM raw_observations)),
procedures_walk AS (
    SELECT 'procedures' AS table_name, t, max(t) OVER (ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
    FROM (SELECT row_number() OVER () AS rn, CASE WHEN regexp_matches(date, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z?$') THEN TRY_CAST(substr(date, 1, 10) || ' ' || substr(date, 12, 8) AS TIMESTAMP) WHEN regexp_matches(date, '^\d{4}-\d{2}-\d{2}$') THEN CAST(TRY_CAST(date AS DATE) AS TIMESTAMP) END AS t FROM raw_procedures)),
walked AS (SELECT * FROM encounters_walk UNION ALL SELECT * FROM conditions_walk UNION ALL SELECT * FROM medications_walk UNION ALL SELECT * FROM allergies_walk UNION ALL SELECT * FROM observations_walk UNION ALL SELECT * FROM procedures_walk),
gaps AS (
    SELECT table_name, t, CASE WHEN t < prior_max THEN epoch_us(prior_max) - epoch_us(t) END AS gap
    FROM walked WHERE t IS NOT NULL)
SELECT table_name, count(*) AS rows_timed, count(gap) AS late_rows,
       CAST(CAST((2 * COALESCE(max(gap), 0) * 100 + 3600000000) // 7200000000 AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(22,2)) AS max_lateness_hours
FROM gaps GROUP BY table_name
