WITH shown AS (
    SELECT DISTINCT
           *,
           regexp_extract(html, '(?s)<span[^>]* class="page-no"[^>]*>(.*?)</span>', 1) AS page_text,
           try_cast(regexp_extract(page_text, '^[\t-\r\x85\pZ]*([0-9]+)[\t-\r\x85\pZ]*$', 1)
                    AS INTEGER) AS shown_no,
           coalesce(shown_no = page_no AND NOT contains(url, 'login'), false) AS good
    FROM listing_pages
)
SELECT *,
       good AND row_number() OVER (PARTITION BY tenant_id, crawl_id, page_no, good
                                   ORDER BY fetched_at DESC, fetch_id DESC) = 1 AS accepted
FROM shown
