-- patient_event_timeline: expected result in DuckDB SQL over the raw export tables.
-- Rows tied on the whole order are equal in every column but seq, so any numbering of ties
-- gives the same rows.
WITH
enc_rows AS (SELECT *, row_number() OVER () AS rn FROM raw_encounters),
enc_first AS (SELECT * FROM enc_rows WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY rn) = 1),
events AS (
    SELECT md5(patient) AS patient_key, CASE WHEN regexp_matches(start, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z?$') THEN TRY_CAST(substr(start, 1, 10) || ' ' || substr(start, 12, 8) AS TIMESTAMP) END AS event_time, 'encounter' AS event_type, code, description FROM enc_first
    UNION ALL
    SELECT md5(patient), CASE WHEN regexp_matches(start, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z?$') THEN TRY_CAST(substr(start, 1, 10) || ' ' || substr(start, 12, 8) AS TIMESTAMP) WHEN regexp_matches(start, '^\d{4}-\d{2}-\d{2}$') THEN CAST(TRY_CAST(start AS DATE) AS TIMESTAMP) END, 'diagnosis', code, description FROM raw_conditions
    UNION ALL
    SELECT md5(patient), CASE WHEN regexp_matches(start, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z?$') THEN TRY_CAST(substr(start, 1, 10) || ' ' || substr(start, 12, 8) AS TIMESTAMP) WHEN regexp_matches(start, '^\d{4}-\d{2}-\d{2}$') THEN CAST(TRY_CAST(start AS DATE) AS TIMESTAMP) END, 'prescription', code, description FROM raw_medications
    UNION ALL
    SELECT md5(patient), CASE WHEN regexp_matches(start, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z?$') THEN TRY_CAST(substr(start, 1, 10) || ' ' || substr(start, 12, 8) AS TIMESTAMP) WHEN regexp_matches(start, '^\d{4}-\d{2}-\d{2}$') THEN CAST(TRY_CAST(start AS DATE) AS TIMESTAMP) END, 'allergy', code, description FROM raw_allergies
    UNION ALL
    SELECT md5(patient), CASE WHEN regexp_matches(date, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z?$') THEN TRY_CAST(substr(date, 1, 10) || ' ' || substr(date, 12, 8) AS TIMESTAMP) WHEN regexp_matches(date, '^\d{4}-\d{2}-\d{2}$') THEN CAST(TRY_CAST(date AS DATE) AS TIMESTAMP) END, 'lab', code, description FROM raw_observations
    UNION ALL
    SELECT md5(patient), CASE WHEN regexp_matches(date, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z?$') THEN TRY_CAST(substr(date, 1, 10) || ' ' || substr(date, 12, 8) AS TIMESTAMP) WHEN regexp_matches(date, '^\d{4}-\d{2}-\d{2}$') THEN CAST(TRY_CAST(date AS DATE) AS TIMESTAMP) END, 'procedure', code, description FROM raw_procedures)
SELECT patient_key,
       row_number() OVER (PARTITION BY patient_key ORDER BY event_time ASC NULLS LAST, event_type ASC NULLS LAST,
                          code ASC NULLS LAST, description ASC NULLS LAST) AS seq,
       event_time, event_type, code, description
FROM events
