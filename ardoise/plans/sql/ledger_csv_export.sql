-- uses: ledger_movements
SELECT tenant_id,
       nom,
       seq AS line_no,
       nom || '_ventes.csv' AS file_name,
       array_to_string(
           [if(regexp_matches(field, '[,"\r\n]'), '"' || replace(field, '"', '""') || '"', field)
            FOR field IN [nom, date_text, coalesce(reference, ''), libelle,
                          total::VARCHAR, solde::VARCHAR]],
           ',') AS csv_line
FROM ledger_movements
UNION ALL
SELECT DISTINCT tenant_id, nom, 0, nom || '_ventes.csv', 'nom,date,reference,libelle,total,solde'
FROM ledger_rows
