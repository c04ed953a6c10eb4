-- uses: checked_fetches
SELECT tenant_id,
       crawl_id,
       count(*) AS fetch_count,
       count(*) FILTER (NOT good) AS bad_fetches,
       count(*) FILTER (accepted) AS accepted_pages,
       max(page_no) FILTER (accepted) AS last_page,
       coalesce(list(page_no ORDER BY page_no) FILTER (accepted) = range(1, accepted_pages + 1)
                AND regexp_matches(arg_max(html, page_no) FILTER (accepted),
                                   '<button[^>]* class="next disabled"'),
                false) AS complete
FROM checked_fetches
GROUP BY tenant_id, crawl_id
