-- uses: ledger_movements
SELECT tenant_id,
       nom,
       count(*) AS row_count,
       any_value(base)::DECIMAL(28, 2) AS opening_recomputed,
       sum(if(in_sales_total, total, 0))::DECIMAL(28, 2) AS total_sales,
       sum(if(is_payment, total, 0))::DECIMAL(28, 2) AS total_payments,
       sum(if(is_credit, total, 0))::DECIMAL(28, 2) AS total_credits,
       sum(if(is_return, total, 0))::DECIMAL(28, 2) AS total_returns,
       arg_max(ledger_movements.solde, row_id) AS closing_computed,
       any_value(closing_balances.solde) AS closing_printed
FROM ledger_movements
LEFT JOIN closing_balances USING (tenant_id, nom)
GROUP BY tenant_id, nom
