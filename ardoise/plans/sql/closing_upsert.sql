-- uses: account_statements, statement_bounds
WITH stated AS (
    SELECT tenant_id,
           nom,
           arg_max(closing, recency) AS closing,
           arg_max(statement_id, recency) AS statement_id
    FROM account_statements
    JOIN statement_bounds USING (statement_id)
    WHERE statement_bounds.closing IS NOT NULL
    GROUP BY tenant_id, nom
)
SELECT tenant_id,
       nom,
       coalesce(closing, kept.solde) AS solde,
       statement_id,
       CASE WHEN kept.solde IS NULL THEN 'inserted'
            WHEN closing IS NULL THEN 'kept'
            ELSE 'replaced' END AS outcome
FROM closing_balances kept
FULL JOIN stated USING (tenant_id, nom)
