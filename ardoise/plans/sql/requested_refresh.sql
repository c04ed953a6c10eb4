-- uses: request_dispatch, directory_refresh, download_attempts
WITH recrawling AS (
    SELECT tenant_id FROM request_dispatch WHERE job = 'directory' AND status = 'ok'
), entries AS (
    SELECT tenant_id, nom, client_key FROM directory_refresh SEMI JOIN recrawling USING (tenant_id)
    UNION ALL
    SELECT tenant_id, nom, client_key FROM customer_keys ANTI JOIN recrawling USING (tenant_id)
), tasks AS (
    SELECT r.request_id,
           e.nom AS customer,
           usable,
           row_number() OVER (PARTITION BY e.tenant_id, e.nom
                              ORDER BY fetched_at DESC NULLS LAST, statement_id DESC) AS recency
    FROM request_dispatch r
    JOIN entries e ON e.tenant_id = r.tenant_id AND (r.nom IS NULL OR r.nom = e.nom)
    LEFT JOIN (FROM download_attempts WHERE usable) d
        ON d.request_id = r.request_id AND d.tenant_id = r.tenant_id AND d.client_key = e.client_key
    WHERE r.job = 'statements' AND r.status = 'ok'
)
SELECT request_id,
       tenant_id,
       job,
       status,
       count(DISTINCT customer) AS customers,
       count(DISTINCT customer) FILTER (usable) AS delivered,
       count(*) FILTER (usable AND recency = 1) AS posted
FROM request_dispatch
LEFT JOIN tasks USING (request_id)
GROUP BY request_id, tenant_id, job, status
