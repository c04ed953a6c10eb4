-- uses: account_statements, statement_refresh
WITH choices AS (
    SELECT tenant_id,
           nom,
           arg_max(statement_id, recency) FILTER (landed_at < TIMESTAMP '2025-03-01') AS first_id,
           arg_max(statement_id, recency) AS final_id
    FROM account_statements
    GROUP BY tenant_id, nom
)
SELECT tenant_id,
       nom,
       first_id AS first_statement_id,
       final_id AS statement_id,
       CASE WHEN first_id = final_id THEN 'skipped'
            WHEN first_id IS NULL THEN 'loaded'
            ELSE 'replaced' END AS outcome,
       count(seq) AS row_count,
       arg_max(solde, seq) AS last_solde
FROM choices
LEFT JOIN statement_refresh USING (tenant_id, nom)
GROUP BY tenant_id, nom, first_id, final_id
