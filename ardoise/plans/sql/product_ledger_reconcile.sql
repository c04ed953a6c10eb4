-- uses: ledger_movements
WITH itemised AS (
    SELECT tenant_id, nom, date_text, coalesce(sum(total), 0) AS listed
    FROM product_rows
    WHERE nom IS NOT NULL AND date_text IS NOT NULL
    GROUP BY tenant_id, nom, date_text
), sales AS (
    SELECT tenant_id, nom, date_text, sum(total) AS sold
    FROM ledger_movements
    SEMI JOIN itemised USING (tenant_id, nom)
    WHERE is_sale
    GROUP BY tenant_id, nom, date_text
)
SELECT tenant_id,
       nom,
       date_text,
       coalesce(listed, 0)::DECIMAL(28, 2) AS product_total,
       coalesce(sold, 0)::DECIMAL(28, 2) AS sales_total,
       (product_total - sales_total)::DECIMAL(28, 2) AS difference,
       CASE WHEN listed IS NULL THEN 'no_products'
            WHEN sold IS NULL THEN 'no_sales'
            WHEN abs(difference) <= 0.01 THEN 'balanced'
            ELSE 'unbalanced' END AS status
FROM itemised
FULL JOIN sales USING (tenant_id, nom, date_text)
