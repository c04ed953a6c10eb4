-- uses: download_attempts
WITH numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY tenant_id, request_id, client_key
                              ORDER BY fetched_at, statement_id) AS attempt_no
    FROM download_attempts
)
SELECT tenant_id,
       request_id,
       client_key,
       count(*) AS attempts,
       min(attempt_no) FILTER (usable) AS success_no,
       arg_min(statement_id, attempt_no) FILTER (usable) AS statement_id,
       CASE WHEN success_no = 1 THEN 'first_try'
            WHEN success_no > 1 THEN 'retried'
            WHEN attempts >= 4 THEN 'failed'
            ELSE 'retry_due' END AS outcome,
       CASE WHEN outcome = 'retry_due' THEN (5 * (attempts - 1))::INTEGER END AS wait_seconds,
       arg_max(file_status, attempt_no) FILTER (NOT usable) AS last_error
FROM numbered
GROUP BY tenant_id, request_id, client_key
