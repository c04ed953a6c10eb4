-- uses: refreshed_entries, running_balance
SELECT tenant_id, nom, date_text, NULL::TEXT AS reference, libelle, total, solde
FROM refreshed_entries
JOIN running_balance USING (statement_id)
UNION ALL
SELECT tenant_id, nom, date_text, reference, libelle, total, solde
FROM ledger_rows
ANTI JOIN refreshed_entries USING (tenant_id, nom)
