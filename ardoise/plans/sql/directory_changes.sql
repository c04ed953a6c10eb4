-- uses: directory_dedup
WITH steps AS (
    SELECT *, lag(crawl_id) OVER (PARTITION BY tenant_id ORDER BY crawl_id) AS previous_crawl_id
    FROM (SELECT DISTINCT tenant_id, crawl_id FROM directory_listing)
    QUALIFY previous_crawl_id IS NOT NULL
), seen AS (
    SELECT tenant_id, crawl_id, client_key, nom
    FROM directory_dedup
    WHERE verdict IN ('kept', 'replaced')
), earlier AS (
    SELECT steps.*, client_key, nom AS old_nom
    FROM steps JOIN seen ON seen.tenant_id = steps.tenant_id AND seen.crawl_id = previous_crawl_id
), later AS (
    SELECT steps.*, client_key, nom AS new_nom
    FROM steps JOIN seen USING (tenant_id, crawl_id)
)
SELECT tenant_id,
       crawl_id,
       client_key,
       previous_crawl_id,
       CASE WHEN old_nom IS NULL THEN 'added'
            WHEN new_nom IS NULL THEN 'removed'
            ELSE 'renamed' END AS change_kind,
       old_nom,
       new_nom
FROM earlier
FULL JOIN later USING (tenant_id, crawl_id, previous_crawl_id, client_key)
WHERE old_nom IS DISTINCT FROM new_nom
