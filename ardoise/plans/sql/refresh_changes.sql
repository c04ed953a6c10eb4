-- uses: latest_statements, statement_refresh, ledger_movements
WITH stored_rows AS (
    SELECT *, row_number() OVER (PARTITION BY tenant_id, nom, date_text, libelle, total) AS copy_no
    FROM ledger_movements
), fresh_rows AS (
    SELECT *, row_number() OVER (PARTITION BY tenant_id, nom, date_text, libelle, total) AS copy_no
    FROM statement_refresh
), paired AS (
    SELECT tenant_id, nom, s.seq AS old_seq, s.solde AS was, f.seq AS new_seq, f.solde AS becomes
    FROM stored_rows s
    FULL JOIN fresh_rows f USING (tenant_id, nom, date_text, libelle, total, copy_no)
)
SELECT tenant_id,
       nom,
       statement_id,
       count(old_seq + new_seq) AS unchanged_rows,
       count(new_seq) - unchanged_rows AS added_rows,
       count(old_seq) - unchanged_rows AS removed_rows,
       arg_max(was, old_seq) AS old_solde,
       arg_max(becomes, new_seq) AS new_solde
FROM latest_statements
LEFT JOIN paired USING (tenant_id, nom)
WHERE statement_id IS NOT NULL
GROUP BY tenant_id, nom, statement_id
