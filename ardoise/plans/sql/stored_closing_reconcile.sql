-- uses: account_summary
SELECT tenant_id,
       nom,
       closing_computed,
       solde AS closing_printed,
       (closing_computed::DECIMAL(27, 2) - solde)::DECIMAL(28, 2) AS difference,
       CASE WHEN closing_computed IS NULL THEN 'no_ledger'
            WHEN solde IS NULL THEN 'no_closing'
            WHEN abs(difference) <= 0.01 THEN 'balanced'
            WHEN abs(closing_computed::DECIMAL(27, 2) + solde) <= 0.01 THEN 'sign_lost'
            ELSE 'unbalanced' END AS status
FROM account_summary
FULL JOIN closing_balances USING (tenant_id, nom)
