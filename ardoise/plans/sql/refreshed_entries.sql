-- uses: directory_refresh, download_attempts, statement_bounds
SELECT tenant_id,
       nom,
       arg_max(statement_id, (fetched_at, statement_id)) AS statement_id,
       arg_max(closing, (fetched_at, statement_id)) AS closing
FROM directory_refresh
JOIN (FROM download_attempts WHERE usable) USING (tenant_id, client_key)
LEFT JOIN statement_bounds USING (statement_id)
GROUP BY ALL
