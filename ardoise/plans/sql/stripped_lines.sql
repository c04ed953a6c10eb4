-- uses: words_to_lines
SELECT statement_id,
       line_no,
       regexp_replace(line_text, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS line_text
FROM words_to_lines
