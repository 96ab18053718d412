-- stream_payer_running_totals: expected final content of the running-total sink, in DuckDB SQL over the raw export tables.
SELECT md5(payer) AS payer_key, count(*) AS claims,
       CAST(sum(CASE WHEN regexp_matches(total_claim_cost, '^[+-]?(\d+\.?\d*|\.\d+)$') THEN TRY_CAST(total_claim_cost AS DECIMAL(12,2)) END) AS DECIMAL(22,2)) AS billed,
       CAST(sum(CASE WHEN regexp_matches(payer_coverage, '^[+-]?(\d+\.?\d*|\.\d+)$') THEN TRY_CAST(payer_coverage AS DECIMAL(12,2)) END) AS DECIMAL(22,2)) AS covered
FROM raw_encounters
GROUP BY md5(payer)
