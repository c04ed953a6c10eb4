-- uses: statement_movements
SELECT statement_id,
       line_no,
       date_text,
       amount,
       count(*) FILTER (is_payment) OVER alike AS payment_count,
       count(*) FILTER (NOT is_payment) OVER alike AS offset_count
FROM statement_movements
WHERE is_payment <> (is_return OR is_credit)
WINDOW alike AS (PARTITION BY statement_id, date_text, amount)
QUALIFY is_payment
    AND offset_count > 0
    AND count(*) FILTER (is_payment) OVER (alike ORDER BY line_no) > offset_count
