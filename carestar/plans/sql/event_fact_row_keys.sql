-- event_fact_row_keys: expected result in DuckDB SQL over the raw export tables.
-- Identical rows are numbered 1..n; the key hashes the row's values as a JSON array with that number.
WITH
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY date, patient, encounter, category, code, description, value, units, type) AS occurrence FROM raw_observations),
keyed AS (
    SELECT *, md5(to_json([date, patient, encounter, category, code, description, value, units, type, CAST(occurrence AS VARCHAR)])) AS row_key FROM numbered)
SELECT row_key, occurrence, date, patient, encounter, category, code, description, value, units, type
FROM keyed
