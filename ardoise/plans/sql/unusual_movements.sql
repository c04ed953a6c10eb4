-- uses: ledger_movements
WITH sales AS (
    SELECT row_id, tenant_id, nom, abs(total) AS amount,
           quantile_disc(amount, 0.5) OVER (PARTITION BY tenant_id, nom) AS usual_amount
    FROM ledger_movements
    WHERE is_sale
)
SELECT *, (quantile_disc(abs(amount - usual_amount), 0.5) OVER account)::DECIMAL(18, 2) AS spread
FROM sales
WINDOW account AS (PARTITION BY tenant_id, nom)
QUALIFY count(*) OVER account >= 8
    AND spread > 0
    AND amount - usual_amount > 6 * spread::DECIMAL(28, 2)
