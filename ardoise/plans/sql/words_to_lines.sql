SELECT statement_id,
       row_number() OVER (PARTITION BY statement_id ORDER BY page_no, line_top) AS line_no,
       page_no,
       line_top,
       string_agg(word, ' ' ORDER BY word_no) AS line_text,
       count(*) AS word_count
FROM (SELECT DISTINCT *, round_even(top_pos, 0)::BIGINT AS line_top FROM statement_words)
GROUP BY statement_id, page_no, line_top
