-- uses: download_attempts, latest_statements
WITH landed AS (
    SELECT statement_id,
           count(DISTINCT (page_no, word_no)) AS words,
           greatest(max(page_no), 0) - count(DISTINCT page_no) FILTER (page_no >= 1) AS gaps
    FROM statement_words
    GROUP BY statement_id
), judged AS (
    SELECT statement_id, tenant_id, client_key,
           CASE WHEN usable IS NULL THEN 'unlogged'
                WHEN words > 0 AND NOT usable THEN 'not_usable'
                WHEN words IS NULL AND usable THEN 'no_words'
                WHEN gaps > 0 THEN 'lost_pages' END AS finding,
           coalesce(words, 0) AS word_count,
           coalesce(gaps, 0) AS missing_pages
    FROM download_attempts
    FULL JOIN landed USING (statement_id)
)
SELECT statement_id, nom, tenant_id, client_key, finding, word_count, missing_pages,
       coalesce(held, 0) AS rows_at_stake
FROM judged
LEFT JOIN (SELECT statement_id, nom FROM latest_statements) USING (statement_id)
LEFT JOIN (SELECT tenant_id, nom, count(*) AS held FROM ledger_rows GROUP BY ALL)
    USING (tenant_id, nom)
WHERE finding IS NOT NULL
