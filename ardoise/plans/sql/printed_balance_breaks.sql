-- uses: running_balance, parse_lines, statement_bounds
SELECT statement_id,
       line_no,
       total,
       if(suppressed, 0, total) AS effect,
       (printed_balance - coalesce(lag(printed_balance) OVER in_order, opening))::DECIMAL(18, 2)
           AS printed_step,
       CASE WHEN printed_step = total THEN 'wrongly_suppressed'
            WHEN printed_step = 0 THEN 'not_applied'
            WHEN printed_step = -total THEN 'wrong_sign'
            WHEN abs(printed_step) > abs(total) AND (abs(printed_step) - abs(total)) % 1000 = 0
                THEN 'lost_thousands'
            ELSE 'other' END AS cause
FROM running_balance
JOIN parse_lines USING (statement_id, line_no)
JOIN statement_bounds USING (statement_id)
WINDOW in_order AS (PARTITION BY statement_id ORDER BY line_no)
QUALIFY printed_step <> effect
