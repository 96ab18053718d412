-- dim_organizations: expected result in DuckDB SQL over the raw export tables.
WITH
org_rows AS (SELECT *, row_number() OVER () AS rn FROM raw_organizations),
org_first AS (SELECT * FROM org_rows WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY rn) = 1),
dim_organizations AS (SELECT md5(id) AS organization_key, id AS organization_id, name AS organization_name, city, state FROM org_first)
SELECT * FROM dim_organizations
