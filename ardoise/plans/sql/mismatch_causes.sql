-- uses: statement_reconcile, statement_bounds, statement_stats, printed_balance_breaks
SELECT statement_id,
       difference,
       rejected_count,
       count(line_no) AS break_count,
       min(line_no) AS first_break_no,
       CASE WHEN abs(closing_computed + closing_printed) <= 0.01 THEN 'closing_sign_lost'
            WHEN header_no IS NULL THEN 'no_section'
            WHEN rejected_count > 0 THEN 'rejected_lines'
            ELSE coalesce(arg_min(cause, line_no), 'unexplained') END AS cause
FROM statement_reconcile
JOIN statement_bounds USING (statement_id)
JOIN statement_stats USING (statement_id)
LEFT JOIN printed_balance_breaks USING (statement_id)
WHERE status = 'unbalanced'
GROUP BY statement_id, difference, rejected_count, closing_computed, closing_printed, header_no
