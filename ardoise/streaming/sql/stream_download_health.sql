-- uses: download_attempts
SELECT tenant_id,
       date_trunc('hour', fetched_at) AS hour_start,
       count(*) AS attempts,
       count(*) FILTER (file_status IN ('no_response', 'http_error')) AS http_failures,
       count(*) FILTER (file_status IN ('no_file', 'too_small')) AS bad_files,
       count(*) FILTER (usable) AS usable_count,
       sum(if(usable, size_bytes, 0))::BIGINT AS usable_bytes,
       count(*) FILTER (landed_at > fetched_at + INTERVAL 900 SECOND) AS late_count
FROM download_attempts
GROUP BY tenant_id, hour_start
