-- uses: directory_refresh, download_attempts, statement_bounds, running_balance, product_append
WITH posted AS (
    SELECT tenant_id,
           nom,
           arg_max(statement_id, (fetched_at, statement_id)) AS statement_id,
           arg_max(closing, (fetched_at, statement_id)) AS stated
    FROM directory_refresh
    JOIN (FROM download_attempts WHERE usable) USING (tenant_id, client_key)
    LEFT JOIN statement_bounds USING (statement_id)
    GROUP BY ALL
), closings AS (
    FROM closing_balances
    FULL JOIN posted USING (tenant_id, nom)
    FULL JOIN (SELECT tenant_id, nom, arg_max(solde_final, (made_at, batch_id)) AS delivered
               FROM product_batches GROUP BY ALL) USING (tenant_id, nom)
), stages(step, stage) AS (
    VALUES (1, 'directory'), (2, 'statements'), (3, 'products')
), held AS (
    SELECT step, 'customer_keys' AS table_name, tenant_id, nom, 0 AS amount
    FROM stages, directory_refresh
    UNION ALL
    SELECT step, 'ledger_rows', tenant_id, nom, total
    FROM stages, (ledger_rows LEFT JOIN posted USING (tenant_id, nom))
    WHERE step = 1 OR statement_id IS NULL
    UNION ALL
    SELECT step, 'ledger_rows', tenant_id, nom, total
    FROM stages, (posted JOIN running_balance USING (statement_id))
    WHERE step > 1
    UNION ALL
    SELECT step, 'closing_balances', tenant_id, nom,
           coalesce(if(step > 2, delivered, NULL), if(step > 1, stated, NULL), solde) AS amount
    FROM stages, closings
    WHERE amount IS NOT NULL
    UNION ALL
    SELECT step, 'product_rows', tenant_id, nom, total
    FROM stages, product_append
    WHERE step > 2 OR origin = 'stored'
), copies AS (
    SELECT tenant_id, step, stage,
           unnest(['customer_keys', 'ledger_rows', 'closing_balances', 'product_rows'])
               AS table_name
    FROM pharmacies, stages
)
SELECT tenant_id,
       stage,
       table_name,
       count(held.step) AS row_count,
       count(DISTINCT nom) AS account_count,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount_sum
FROM copies
LEFT JOIN held USING (tenant_id, step, table_name)
GROUP BY ALL
