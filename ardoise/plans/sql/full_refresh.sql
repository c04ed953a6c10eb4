-- uses: directory_refresh, download_attempts, statement_bounds, running_balance
WITH entries AS (
    SELECT tenant_id,
           nom,
           client_key,
           arg_max(statement_id, (fetched_at, statement_id)) AS statement_id,
           arg_max(closing, (fetched_at, statement_id)) AS closing
    FROM directory_refresh
    LEFT JOIN (FROM download_attempts WHERE usable) USING (tenant_id, client_key)
    LEFT JOIN statement_bounds USING (statement_id)
    GROUP BY tenant_id, nom, client_key
), ledger AS (
    SELECT tenant_id, nom, line_no AS place, lower(libelle) AS wording, total, solde
    FROM entries JOIN running_balance USING (statement_id)
    UNION ALL
    SELECT tenant_id, nom, row_id, lower(libelle), total, solde
    FROM entries JOIN ledger_rows USING (tenant_id, nom)
    WHERE statement_id IS NULL
)
SELECT tenant_id,
       nom,
       client_key,
       statement_id,
       count(place) AS row_count,
       sum(if(contains(wording, 'vente') AND NOT regexp_matches(wording, 'paiement|retour'),
              total, 0))::DECIMAL(28, 2) AS total_sales,
       sum(if(contains(wording, 'paiement'), total, 0))::DECIMAL(28, 2) AS total_payments,
       sum(if(contains(wording, 'avoir'), total, 0))::DECIMAL(28, 2) AS total_credits,
       sum(if(contains(wording, 'retour'), total, 0))::DECIMAL(28, 2) AS total_returns,
       arg_max(ledger.solde, place) AS closing_computed,
       any_value(coalesce(closing, closing_balances.solde)) AS closing_printed
FROM entries
LEFT JOIN ledger USING (tenant_id, nom)
LEFT JOIN closing_balances USING (tenant_id, nom)
GROUP BY tenant_id, nom, client_key, statement_id
