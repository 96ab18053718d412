-- dim_payers: expected result in DuckDB SQL over the raw export tables.
WITH
pay_rows AS (SELECT *, row_number() OVER () AS rn FROM raw_payers),
pay_first AS (SELECT * FROM pay_rows WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY rn) = 1),
dim_payers AS (SELECT md5(id) AS payer_key, id AS payer_id, name AS payer_name, city, state_headquartered AS state FROM pay_first)
SELECT * FROM dim_payers
