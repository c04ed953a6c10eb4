-- uses: stripped_lines, statement_bounds
SELECT statement_id,
       line_no,
       line_text,
       regexp_extract(
           line_text,
           '(?s)^([0-9]{4}-[0-9]{2}-[0-9]{2})[\t-\r\x85\pZ]+(.*?)[\t-\r\x85\pZ]+'
               || '(-?[0-9]{1,3}[.,][0-9]{2})[\t-\r\x85\pZ]+'
               || '(-?[0-9]{1,3}(?: [0-9]{3}){0,4}[.,][0-9]{2})$',
           ['day', 'label', 'amount', 'balance']) AS parts
FROM stripped_lines
JOIN statement_bounds USING (statement_id)
WHERE line_no > header_no
  AND (closing_no IS NULL OR line_no < closing_no)
  AND regexp_matches(line_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
