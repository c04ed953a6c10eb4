-- uses: ledger_movements
WITH levels AS (
    SELECT *, unnest(['month', 'year', 'tenant', 'all']) AS grain FROM ledger_movements
)
SELECT grain,
       CASE WHEN grain <> 'all' THEN tenant_id END AS tenant_id,
       CASE grain WHEN 'month' THEN date_text[:7] WHEN 'year' THEN date_text[:4] ELSE 'all' END
           AS period_text,
       count(*) AS row_count,
       sum(if(in_sales_total, total, 0))::DECIMAL(28, 2) AS total_sales,
       sum(if(is_payment, total, 0))::DECIMAL(28, 2) AS total_payments,
       sum(if(is_credit, total, 0))::DECIMAL(28, 2) AS total_credits,
       sum(if(is_return, total, 0))::DECIMAL(28, 2) AS total_returns
FROM levels
WHERE entry_date IS NOT NULL OR grain IN ('tenant', 'all')
GROUP BY 1, 2, 3
