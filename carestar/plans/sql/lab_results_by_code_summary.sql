-- lab_results_by_code_summary: expected result in DuckDB SQL over the raw export tables.
WITH
obs AS (SELECT *, CASE WHEN regexp_matches(value, '^[+-]?(\d+\.?\d*|\.\d+)$') THEN TRY_CAST(value AS DECIMAL(12,2)) END AS v FROM raw_observations)
SELECT code, units, COUNT(*) AS readings, COUNT(v) AS numeric_readings,
  COUNT(*) FILTER (WHERE value IS NOT NULL AND value <> '' AND v IS NULL) AS text_values, MIN(v) AS min_value, MAX(v) AS max_value,
  COUNT(DISTINCT patient) AS patients FROM obs GROUP BY code, units
