-- uses: directory_refresh
WITH listed AS (
    SELECT tenant_id, nom, client_key, 'stored' AS origin FROM customer_keys
    UNION ALL
    SELECT tenant_id, nom, client_key, 'crawled'
    FROM directory_refresh ANTI JOIN customer_keys USING (tenant_id)
)
SELECT *,
       EXISTS (FROM ledger_rows l WHERE l.tenant_id = listed.tenant_id AND l.nom = listed.nom)
           AS has_ledger
FROM listed
SEMI JOIN pharmacies USING (tenant_id)
