-- uses: request_dispatch, ledger_movements
SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY row_id) AS seq,
       tenant_id,
       nom,
       date_text,
       reference,
       libelle,
       total::VARCHAR AS total_text,
       solde::VARCHAR AS solde_text
FROM request_dispatch
JOIN ledger_movements USING (tenant_id, nom)
WHERE entry_date BETWEEN start_date AND end_date
