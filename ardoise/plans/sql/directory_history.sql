-- uses: directory_dedup, cleaned_listing
WITH runs AS (
    SELECT *,
           row_number() OVER (PARTITION BY tenant_id, client_key ORDER BY crawl_id)
           - row_number() OVER (PARTITION BY tenant_id, client_key, nom, organisme
                                ORDER BY crawl_id) AS run_id
    FROM cleaned_listing
    SEMI JOIN (FROM directory_dedup WHERE verdict IN ('kept', 'replaced'))
        USING (crawl_id, page_no, row_no)
)
SELECT tenant_id,
       client_key,
       (row_number() OVER versions)::INTEGER AS version_no,
       nom,
       organisme,
       arg_min(seen_at, crawl_id) AS valid_from,
       lead(valid_from) OVER versions AS valid_to,
       count(*) AS sightings
FROM runs
GROUP BY tenant_id, client_key, nom, organisme, run_id
WINDOW versions AS (PARTITION BY tenant_id, client_key ORDER BY min(crawl_id))
