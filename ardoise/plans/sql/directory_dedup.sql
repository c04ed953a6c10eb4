-- uses: cleaned_listing
WITH marked AS (
    SELECT *,
           client_key IS NOT NULL AND row_number() OVER (
               PARTITION BY tenant_id, crawl_id, client_key ORDER BY page_no, row_no
           ) = 1 AS is_first
    FROM cleaned_listing
)
SELECT crawl_id,
       page_no,
       row_no,
       tenant_id,
       nom,
       client_key,
       CASE WHEN client_key IS NULL THEN 'no_key'
            WHEN NOT is_first THEN 'repeated_key'
            WHEN row_number() OVER (PARTITION BY tenant_id, crawl_id, nom, is_first
                                    ORDER BY page_no DESC, row_no DESC) > 1 THEN 'replaced'
            ELSE 'kept' END AS verdict
FROM marked
