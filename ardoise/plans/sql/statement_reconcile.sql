-- uses: statement_bounds, running_balance
SELECT statement_id,
       count(line_no) AS row_count,
       opening,
       coalesce(arg_max(solde, line_no), opening) AS closing_computed,
       closing AS closing_printed,
       (closing_computed - closing)::DECIMAL(18, 2) AS difference,
       CASE WHEN closing IS NULL THEN 'no_closing'
            WHEN abs(difference) <= 0.01 THEN 'balanced'
            ELSE 'unbalanced' END AS status
FROM statement_bounds
LEFT JOIN running_balance USING (statement_id)
GROUP BY statement_id, opening, closing
