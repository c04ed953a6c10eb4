-- uses: directory_dedup
WITH winners AS (
    SELECT tenant_id, nom, arg_max(client_key, crawl_id) AS new_key, max(crawl_id) AS crawl_id
    FROM directory_dedup
    WHERE verdict = 'kept'
    GROUP BY tenant_id, nom
)
SELECT tenant_id,
       nom,
       coalesce(new_key, customer_keys.client_key) AS client_key,
       crawl_id,
       CASE WHEN customer_keys.nom IS NULL THEN 'inserted'
            WHEN new_key IS NULL THEN 'untouched'
            WHEN new_key = customer_keys.client_key THEN 'confirmed'
            ELSE 'updated' END AS outcome
FROM customer_keys
FULL JOIN winners USING (tenant_id, nom)
