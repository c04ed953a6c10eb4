-- uses: account_summary
SELECT tenant_id, nom, row_count, total_sales, total_payments, total_credits, total_returns,
       last_row_id, closing_computed AS balance
FROM account_summary
JOIN (SELECT tenant_id, nom, max(row_id) AS last_row_id FROM ledger_rows GROUP BY tenant_id, nom)
    USING (tenant_id, nom)
