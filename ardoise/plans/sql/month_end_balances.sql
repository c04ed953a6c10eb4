-- uses: ledger_movements
WITH months AS (
    SELECT last_day(unnest(range(DATE '2017-01-01', DATE '2025-01-01', INTERVAL 1 MONTH)))
               AS month_end
)
SELECT tenant_id,
       nom,
       month_end,
       (base + sum(effect))::DECIMAL(28, 2) AS balance,
       sum(if(last_day(entry_date) = month_end, effect, 0))::DECIMAL(28, 2) AS net_change,
       count(*) FILTER (last_day(entry_date) = month_end) AS row_count
FROM ledger_movements
JOIN months ON entry_date <= month_end
GROUP BY tenant_id, nom, base, month_end
