-- uses: latest_statements, running_balance, ledger_movements
SELECT tenant_id,
       nom,
       row_number() OVER (PARTITION BY tenant_id, nom ORDER BY line_no) AS seq,
       statement_id,
       date_text,
       NULL::VARCHAR AS reference,
       libelle,
       total,
       solde
FROM latest_statements
JOIN running_balance USING (statement_id)
UNION ALL
SELECT tenant_id, nom, seq, NULL, date_text, reference, libelle, total, solde
FROM ledger_movements
ANTI JOIN (FROM latest_statements WHERE usable_count > 0) USING (tenant_id, nom)
