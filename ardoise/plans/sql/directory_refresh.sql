-- uses: crawl_audit, listing_rows
WITH chosen AS (
    SELECT tenant_id, max(crawl_id) AS crawl_id FROM crawl_audit WHERE complete GROUP BY tenant_id
), firsts AS (
    SELECT *
    FROM listing_rows
    JOIN chosen USING (tenant_id, crawl_id)
    WHERE client_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tenant_id, client_key ORDER BY page_no, row_no) = 1
)
SELECT tenant_id, nom, client_key, crawl_id
FROM firsts
QUALIFY row_number() OVER (PARTITION BY tenant_id, nom ORDER BY page_no DESC, row_no DESC) = 1
UNION ALL
SELECT tenant_id, nom, client_key, NULL
FROM customer_keys
ANTI JOIN chosen USING (tenant_id)
