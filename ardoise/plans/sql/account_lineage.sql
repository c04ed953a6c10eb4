-- uses: directory_dedup
WITH RECURSIVE tied AS (
    SELECT tenant_id, nom, client_key FROM customer_keys WHERE client_key IS NOT NULL
    UNION
    SELECT tenant_id, nom, client_key FROM directory_dedup WHERE client_key IS NOT NULL
), reach AS (
    SELECT tenant_id, nom AS origin, nom, client_key FROM tied
    UNION
    SELECT reach.tenant_id, origin, onward.nom, onward.client_key
    FROM reach
    JOIN tied sharing
        ON sharing.tenant_id = reach.tenant_id AND sharing.client_key = reach.client_key
    JOIN tied onward ON onward.tenant_id = sharing.tenant_id AND onward.nom = sharing.nom
)
SELECT tenant_id,
       origin AS nom,
       min(client_key) AS lineage_key,
       count(DISTINCT reach.nom) AS name_count,
       count(DISTINCT client_key) AS key_count,
       key_count = 1 AS unambiguous
FROM reach
GROUP BY tenant_id, origin
