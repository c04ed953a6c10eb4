-- uses: checked_fetches
WITH bodies AS (
    SELECT *,
           regexp_extract(html, '(?s)<table[^>]* class="customers"[^>]*>(.*?)</table>', 1) AS grid,
           regexp_extract_all(regexp_extract(grid, '(?s)<tbody[^>]*>(.*)</tbody>', 1),
                              '(?s)<tr\b[^>]*>(.*?)</tr>', 1) AS body_rows
    FROM checked_fetches
    WHERE accepted
), whole_rows AS (
    SELECT tenant_id, crawl_id, page_no, row_no, row_urls[row_no] AS row_url,
           regexp_extract_all(body_row, '(?s)<th\b[^>]*>(.*?)</th>', 1)[:1]
               || regexp_extract_all(body_row, '(?s)<td\b[^>]*>(.*?)</td>', 1)[:4] AS cells
    FROM (SELECT *, unnest(body_rows) AS body_row, generate_subscripts(body_rows, 1) AS row_no
          FROM bodies)
    QUALIFY min(len(cells)) OVER (PARTITION BY tenant_id, crawl_id, page_no ORDER BY row_no) = 5
), decoded AS (
    SELECT *,
           [cell.regexp_replace('<[^>]*>', '', 'g')
                .replace('&lt;', '<').replace('&gt;', '>').replace('&quot;', '"')
                .replace('&#39;', '''').replace('&nbsp;', ' ').replace('&amp;', '&')
                .regexp_replace('[\t-\r\x85\pZ]+', ' ', 'g').trim()
            FOR cell IN cells] AS texts
    FROM whole_rows
)
SELECT tenant_id,
       crawl_id,
       page_no,
       row_no::INTEGER AS row_no,
       texts[1] AS nom,
       texts[2] AS email,
       texts[3] AS telephone,
       texts[4] AS organisme,
       texts[5] AS immatriculation,
       nullif(regexp_extract(row_url, '/customer/([0-9]+)/', 1), '') AS client_key
FROM decoded
