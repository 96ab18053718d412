-- duplicate_source_rows_report: expected result in DuckDB SQL over the raw export tables.
-- Grouping by the whole row (a struct of all columns) treats NULL as equal to NULL.
WITH
copies AS (
    SELECT 'patients' AS table_name, count(*) AS n FROM raw_patients r GROUP BY r
    UNION ALL SELECT 'organizations', count(*) FROM raw_organizations r GROUP BY r
    UNION ALL SELECT 'providers', count(*) FROM raw_providers r GROUP BY r
    UNION ALL SELECT 'payers', count(*) FROM raw_payers r GROUP BY r
    UNION ALL SELECT 'encounters', count(*) FROM raw_encounters r GROUP BY r
    UNION ALL SELECT 'conditions', count(*) FROM raw_conditions r GROUP BY r
    UNION ALL SELECT 'medications', count(*) FROM raw_medications r GROUP BY r
    UNION ALL SELECT 'allergies', count(*) FROM raw_allergies r GROUP BY r
    UNION ALL SELECT 'observations', count(*) FROM raw_observations r GROUP BY r
    UNION ALL SELECT 'procedures', count(*) FROM raw_procedures r GROUP BY r)
SELECT table_name, sum(n) AS rows, count(*) AS distinct_rows, sum(n) - count(*) AS extra_copies,
       count(*) FILTER (WHERE n > 1) AS repeated_rows, max(n) AS max_copies
FROM copies GROUP BY table_name
