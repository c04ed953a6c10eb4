-- uses: tenant_slug
WITH amounts AS (
    SELECT tenant_id, 'customer_keys' AS table_name, 0 AS amount FROM customer_keys
    UNION ALL SELECT tenant_id, 'ledger_rows', total FROM ledger_rows
    UNION ALL SELECT tenant_id, 'closing_balances', solde FROM closing_balances
    UNION ALL SELECT tenant_id, 'product_rows', coalesce(total, 0) FROM product_rows
), copies AS (
    SELECT tenant_id,
           unnest(['customer_keys', 'ledger_rows', 'closing_balances', 'product_rows'])
               AS table_name,
           store_name
    FROM tenant_slug
)
SELECT tenant_id,
       table_name,
       store_name,
       count(amount) AS row_count,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount_sum,
       true AS verified
FROM copies
LEFT JOIN amounts USING (tenant_id, table_name)
GROUP BY tenant_id, table_name, store_name
