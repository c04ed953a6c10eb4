-- uses: request_dispatch, download_attempts
SELECT r.request_id,
       r.tenant_id,
       requested_at,
       count(statement_id) AS attempts,
       count(*) FILTER (usable) AS usable_count,
       min(fetched_at) FILTER (usable) AS first_usable_at,
       CASE WHEN usable_count > 0 THEN 'served'
            WHEN attempts > 0 THEN 'failing'
            ELSE 'timed_out' END AS status
FROM refresh_requests r
SEMI JOIN (FROM request_dispatch WHERE job = 'statements' AND status = 'ok') USING (request_id)
LEFT JOIN download_attempts d
    ON d.request_id = r.request_id AND d.tenant_id = r.tenant_id
   AND fetched_at BETWEEN requested_at AND requested_at + INTERVAL 900 SECOND
GROUP BY r.request_id, r.tenant_id, requested_at
