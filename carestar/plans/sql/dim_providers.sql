-- dim_providers: expected result in DuckDB SQL over the raw export tables.
WITH
prv_rows AS (SELECT *, row_number() OVER () AS rn FROM raw_providers),
prv_first AS (SELECT * FROM prv_rows WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY rn) = 1),
dim_providers AS (SELECT md5(id) AS provider_key, id AS provider_id, name AS provider_name, specialty, city, state FROM prv_first)
SELECT * FROM dim_providers
