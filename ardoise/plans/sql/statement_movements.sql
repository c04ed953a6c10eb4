-- uses: parse_lines, classify_movements
SELECT *, abs(raw_total) AS amount
FROM parse_lines
JOIN classify_movements USING (statement_id, line_no, libelle)
