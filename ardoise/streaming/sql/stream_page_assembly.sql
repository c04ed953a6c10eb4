-- uses: words_to_lines
SELECT statement_id,
       page_no,
       sum(word_count)::BIGINT AS word_count,
       count(*) AS line_count,
       string_agg(line_text, chr(10) ORDER BY line_no) AS page_text
FROM words_to_lines
GROUP BY statement_id, page_no
