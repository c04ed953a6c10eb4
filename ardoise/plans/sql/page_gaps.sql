SELECT tenant_id,
       crawl_id,
       lag(page_no, 1, 0) OVER (PARTITION BY tenant_id, crawl_id ORDER BY page_no) + 1
           AS first_missing,
       page_no - 1 AS last_missing,
       page_no - first_missing AS missing_pages
FROM (SELECT DISTINCT tenant_id, crawl_id, page_no FROM directory_listing WHERE page_no >= 1)
QUALIFY missing_pages > 0
