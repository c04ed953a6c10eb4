WITH given AS (
    SELECT *,
           coalesce(len(args), 0) AS n,
           requested_at::DATE AS today,
           CASE choice WHEN '1' THEN 'directory' WHEN '4' THEN 'statements' END AS job,
           [CASE WHEN regexp_full_match(arg, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND arg NOT LIKE '0000%'
                 THEN try_cast(arg AS DATE) END FOR arg IN args] AS arg_days,
           if(n = 0, DATE '2017-01-01', arg_days[-2]) AS first_day,
           if(n = 0, today - 1, arg_days[-1]) AS final_day
    FROM refresh_requests
)
SELECT request_id,
       tenant_id,
       job,
       CASE WHEN n NOT IN (0, 2, 3) THEN 'bad_arguments'
            WHEN job IS NULL THEN 'bad_choice'
            WHEN job = 'directory' THEN 'ok'
            WHEN first_day IS NULL OR final_day IS NULL THEN 'bad_date'
            WHEN first_day < DATE '2017-01-01' THEN 'start_too_early'
            WHEN first_day > final_day THEN 'start_after_end'
            WHEN final_day > today THEN 'end_in_future'
            ELSE 'ok' END AS status,
       CASE WHEN job = 'statements' AND status = 'ok' AND n = 3 THEN nullif(args[1], '') END AS nom,
       CASE WHEN job = 'statements' AND status = 'ok' THEN first_day END AS start_date,
       CASE WHEN job = 'statements' AND status = 'ok' THEN final_day END AS end_date
FROM given
