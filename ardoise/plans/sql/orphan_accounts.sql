-- uses: account_summary
WITH itemised AS (
    SELECT tenant_id, nom, count(*) AS line_count
    FROM product_rows
    WHERE nom IS NOT NULL
    GROUP BY tenant_id, nom
), held AS (
    SELECT tenant_id,
           nom,
           coalesce(row_count, 0) AS ledger_count,
           coalesce(line_count, 0) AS product_count,
           closing_computed AS last_solde,
           solde AS closing
    FROM account_summary
    FULL JOIN closing_balances USING (tenant_id, nom)
    FULL JOIN itemised USING (tenant_id, nom)
)
SELECT * FROM held ANTI JOIN customer_keys USING (tenant_id, nom)
