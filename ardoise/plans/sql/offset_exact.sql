-- uses: statement_movements
SELECT statement_id,
       line_no,
       date_text,
       amount,
       count(*) FILTER (is_return OR is_credit) OVER alike AS match_count,
       min(line_no) FILTER (is_return OR is_credit) OVER alike AS first_match_no,
       match_count > 0 AS cancelled
FROM statement_movements
WINDOW alike AS (PARTITION BY statement_id, date_text, amount)
QUALIFY is_payment
