-- uses: customer_contacts
WITH RECURSIVE links AS (
    SELECT a.tenant_id, a.client_key AS here, b.client_key AS there
    FROM customer_contacts a
    JOIN customer_contacts b ON a.tenant_id = b.tenant_id
    WHERE a.email = b.email OR a.telephone = b.telephone OR a.immatriculation = b.immatriculation
), reach AS (
    SELECT tenant_id, client_key, client_key AS here FROM customer_contacts
    UNION
    SELECT tenant_id, client_key, there FROM reach JOIN links USING (tenant_id, here)
)
SELECT tenant_id, client_key, min(here) AS cluster_key, count(*) AS cluster_size
FROM reach
GROUP BY tenant_id, client_key
