-- uses: download_attempts
WITH split AS (
    SELECT *,
           regexp_extract(file_path, '(?:^|/)([0-9]+)/([0-9]+)_([0-9]{1,13})\.pdf$',
                          ['folder', 'prefix', 'millis']) AS parts,
           parts['folder'] <> '' AND parts['folder'] = parts['prefix'] AS regular
    FROM download_attempts
)
SELECT statement_id,
       tenant_id,
       file_status AS status,
       string_split(file_path, '/')[-1] AS file_name,
       CASE WHEN regular THEN parts.folder END AS path_key,
       CASE WHEN regular THEN epoch_ms(try_cast(parts.millis AS BIGINT)) END AS started_at,
       coalesce(path_key = client_key, false) AS key_matches
FROM split
