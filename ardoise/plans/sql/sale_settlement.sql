-- uses: ledger_movements
SELECT tenant_id,
       nom,
       regexp_extract(libelle, '[0-9]+') AS document_no,
       sum(if(is_sale, total, 0))::DECIMAL(28, 2) AS sold,
       sum(if(is_relief, -effect, 0))::DECIMAL(28, 2) AS relieved,
       (sold - relieved)::DECIMAL(28, 2) AS open_amount,
       min(entry_date) FILTER (is_sale) AS sale_date,
       max(entry_date) FILTER (is_relief) AS last_relief_date,
       CASE WHEN open_amount > 0.01 THEN 'open'
            WHEN open_amount < -0.01 THEN 'overpaid'
            ELSE 'settled' END AS status
FROM ledger_movements
WHERE document_no <> ''
GROUP BY tenant_id, nom, document_no
HAVING bool_or(is_sale)
