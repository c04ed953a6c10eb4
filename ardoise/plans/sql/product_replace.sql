-- uses: product_append
WITH newest AS (
    SELECT tenant_id, nom, arg_max(batch_id, (made_at, batch_id)) AS batch_id
    FROM product_batches
    GROUP BY tenant_id, nom
)
SELECT product_append.*
FROM product_append
LEFT JOIN newest USING (tenant_id, nom)
WHERE if(origin = 'stored', batch_id IS NULL, source_id = batch_id)
