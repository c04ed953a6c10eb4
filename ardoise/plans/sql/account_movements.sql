-- uses: ledger_movements
SELECT tenant_id,
       nom,
       seq,
       date_text,
       reference,
       libelle,
       total::VARCHAR AS total_text,
       solde::VARCHAR AS solde_text
FROM ledger_movements
