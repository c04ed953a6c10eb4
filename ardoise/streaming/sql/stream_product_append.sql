-- uses: product_append
WITH delivered AS (
    SELECT tenant_id,
           nom,
           count(DISTINCT batch_id) AS batch_count,
           arg_max(solde_final, (made_at, batch_id)) AS stated
    FROM product_batches
    GROUP BY tenant_id, nom
)
SELECT tenant_id,
       nom,
       batch_count,
       count(*) FILTER (origin = 'batch') AS appended_rows,
       count(origin) AS row_count,
       coalesce(sum(total), 0)::DECIMAL(28, 2) AS total_sum,
       any_value(coalesce(stated, closing_balances.solde)) AS closing
FROM delivered
LEFT JOIN product_append USING (tenant_id, nom)
LEFT JOIN closing_balances USING (tenant_id, nom)
GROUP BY tenant_id, nom, batch_count
