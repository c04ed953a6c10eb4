-- uses: account_statements
SELECT tenant_id,
       nom,
       client_key,
       coalesce(recency, 0) AS usable_count,
       statement_id,
       fetched_at,
       start_date,
       end_date
FROM customer_keys
LEFT JOIN account_statements USING (tenant_id, nom, client_key)
QUALIFY row_number() OVER (PARTITION BY tenant_id, nom ORDER BY recency DESC) = 1
