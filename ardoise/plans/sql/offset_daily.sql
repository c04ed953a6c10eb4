-- uses: statement_movements
SELECT statement_id,
       date_text,
       count(*) FILTER (is_payment) AS payment_count,
       (sum(amount) FILTER (is_payment))::DECIMAL(18, 2) AS payment_sum,
       count(*) FILTER (is_return) AS return_count,
       coalesce(list_contains(list(amount) FILTER (is_return), payment_sum), false) AS cancelled
FROM statement_movements
GROUP BY statement_id, date_text
HAVING payment_count > 0
