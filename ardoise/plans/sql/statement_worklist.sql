-- uses: request_dispatch, download_attempts
SELECT r.request_id,
       c.nom,
       r.tenant_id,
       c.client_key,
       r.start_date,
       r.end_date,
       count(statement_id) AS attempts,
       CASE WHEN c.client_key IS NULL THEN 'no_key'
            WHEN bool_or(usable) THEN 'done'
            WHEN attempts > 0 THEN 'failed'
            ELSE 'pending' END AS status
FROM request_dispatch r
JOIN customer_keys c ON c.tenant_id = r.tenant_id AND (r.nom IS NULL OR r.nom = c.nom)
LEFT JOIN download_attempts d
    ON d.request_id = r.request_id AND d.tenant_id = r.tenant_id AND d.client_key = c.client_key
WHERE r.job = 'statements' AND r.status = 'ok'
GROUP BY r.request_id, c.nom, r.tenant_id, c.client_key, r.start_date, r.end_date
