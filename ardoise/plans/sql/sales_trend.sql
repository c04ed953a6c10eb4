-- uses: ledger_movements
WITH months AS (
    SELECT tenant_id, unnest(range(24)) AS x FROM (SELECT DISTINCT tenant_id FROM ledger_rows)
), sold AS (
    SELECT tenant_id, date_diff('month', DATE '2023-01-01', entry_date) AS x, total
    FROM ledger_movements
    WHERE in_sales_total
), points AS (
    SELECT tenant_id, x, coalesce(sum(total), 0) AS y
    FROM months LEFT JOIN sold USING (tenant_id, x)
    GROUP BY tenant_id, x
)
SELECT tenant_id,
       sum(y)::DECIMAL(28, 2) AS sales_sum,
       regr_slope(y, x) AS slope,
       regr_intercept(y, x) AS intercept,
       intercept + 24 * slope AS forecast
FROM points
GROUP BY tenant_id
