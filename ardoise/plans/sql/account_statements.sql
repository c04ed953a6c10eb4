-- uses: download_attempts
SELECT *,
       row_number() OVER (PARTITION BY tenant_id, nom ORDER BY fetched_at, statement_id) AS recency
FROM customer_keys
JOIN download_attempts USING (tenant_id, client_key)
WHERE usable
