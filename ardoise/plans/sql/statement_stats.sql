-- uses: words_to_lines, parse_lines, rejected_lines
SELECT statement_id,
       count(DISTINCT page_no) AS page_count,
       sum(word_count)::BIGINT AS word_count,
       count(*) AS line_count,
       count(date_text) AS parsed_count,
       count(reason) AS rejected_count,
       string_agg(words_to_lines.line_text, chr(10) ORDER BY line_no)
           FILTER (line_no <= 5) AS head_text,
       arg_min(libelle, line_no) AS first_label
FROM words_to_lines
LEFT JOIN parse_lines USING (statement_id, line_no)
LEFT JOIN rejected_lines USING (statement_id, line_no)
GROUP BY statement_id
