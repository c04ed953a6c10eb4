SELECT DISTINCT
       *,
       CASE WHEN http_status IS NULL THEN 'no_response'
            WHEN http_status <> 200 THEN 'http_error'
            WHEN size_bytes IS NULL THEN 'no_file'
            WHEN size_bytes < 1000 THEN 'too_small'
            ELSE 'usable' END AS file_status,
       file_status = 'usable' AS usable
FROM statement_files
