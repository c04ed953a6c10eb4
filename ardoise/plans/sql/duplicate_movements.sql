SELECT min(row_id) AS first_row_id,
       tenant_id,
       nom,
       date_text,
       libelle,
       total,
       count(*) AS copies,
       max(row_id) AS last_row_id,
       (sum(total) - total)::DECIMAL(28, 2) AS excess
FROM ledger_rows
GROUP BY tenant_id, nom, date_text, libelle, total
HAVING copies > 1
