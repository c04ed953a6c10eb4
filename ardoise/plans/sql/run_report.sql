-- uses: download_attempts, statement_stats, statement_reconcile
WITH marked AS (
    SELECT *,
           usable AND row_number() OVER (PARTITION BY tenant_id, request_id, client_key, usable
                                         ORDER BY fetched_at DESC, statement_id DESC) = 1 AS chosen
    FROM download_attempts
)
SELECT tenant_id,
       request_id,
       count(*) AS attempts,
       count(DISTINCT client_key) AS customers,
       count(*) FILTER (chosen) AS processed,
       customers - processed AS failed,
       coalesce(sum(stats.parsed_count) FILTER (chosen), 0)::BIGINT AS parsed_count,
       coalesce(sum(stats.rejected_count) FILTER (chosen), 0)::BIGINT AS rejected_count,
       count(*) FILTER (chosen AND coalesce(stats.parsed_count, 0) = 0) AS empty_statements,
       count(*) FILTER (chosen AND status = 'unbalanced') AS unbalanced_statements,
       max(fetched_at) AS finished_at
FROM marked
LEFT JOIN statement_stats stats USING (statement_id)
LEFT JOIN statement_reconcile USING (statement_id)
GROUP BY tenant_id, request_id
