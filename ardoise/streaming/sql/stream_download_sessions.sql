-- uses: download_attempts
WITH paused AS (
    SELECT *, fetched_at >= lag(fetched_at) OVER in_time + INTERVAL 900 SECOND AS resumes
    FROM download_attempts
    WINDOW in_time AS (PARTITION BY tenant_id ORDER BY fetched_at, statement_id)
), numbered AS (
    SELECT *,
           count(*) FILTER (resumes) OVER (PARTITION BY tenant_id ORDER BY fetched_at) AS session_no
    FROM paused
)
SELECT tenant_id,
       min(fetched_at) AS session_start,
       max(fetched_at) AS session_end,
       count(*) AS attempts,
       count(*) FILTER (NOT usable) AS failures
FROM numbered
GROUP BY tenant_id, session_no
