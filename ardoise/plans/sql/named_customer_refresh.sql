-- uses: request_dispatch, account_statements, statement_reconcile, account_summary
SELECT tenant_id,
       nom,
       request_id,
       statement_id,
       request_dispatch.start_date,
       request_dispatch.end_date,
       coalesce(account_summary.row_count, 0) AS rows_deleted,
       coalesce(fresh.row_count, 0) AS rows_inserted,
       CASE WHEN fresh.row_count > 0 THEN fresh.closing_computed END AS last_solde,
       coalesce(arg_max(fresh.closing_printed, recency) OVER account, closing_balances.solde)
           AS closing
FROM request_dispatch
JOIN account_statements USING (request_id, tenant_id, nom)
LEFT JOIN statement_reconcile fresh USING (statement_id)
LEFT JOIN account_summary USING (tenant_id, nom)
LEFT JOIN closing_balances USING (tenant_id, nom)
WINDOW account AS (PARTITION BY tenant_id, nom)
QUALIFY recency = max(recency) OVER account
