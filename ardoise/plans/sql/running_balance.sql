-- uses: statement_movements, statement_bounds, offset_exact, offset_daily
SELECT statement_id,
       line_no,
       date_text,
       libelle,
       total,
       is_payment AND (offset_exact.cancelled OR offset_daily.cancelled) AS suppressed,
       (opening + sum(if(suppressed, 0, total))
           OVER (PARTITION BY statement_id ORDER BY line_no))::DECIMAL(18, 2) AS solde
FROM statement_movements
JOIN statement_bounds USING (statement_id)
LEFT JOIN offset_exact USING (statement_id, line_no, date_text)
LEFT JOIN offset_daily USING (statement_id, date_text)
