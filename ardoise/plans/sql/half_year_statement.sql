-- uses: ledger_movements
WITH placed AS (
    SELECT *,
           entry_date < DATE '2024-01-01' AS earlier,
           entry_date BETWEEN DATE '2024-01-01' AND DATE '2024-06-30' AS inside
    FROM ledger_movements
)
SELECT tenant_id,
       nom,
       (base + sum(if(earlier, effect, 0)))::DECIMAL(28, 2) AS opening,
       sum(if(inside AND effect > 0, effect, 0))::DECIMAL(28, 2) AS debits,
       sum(if(inside AND effect < 0, effect, 0))::DECIMAL(28, 2) AS credits,
       (opening + debits + credits)::DECIMAL(28, 2) AS closing,
       count(*) FILTER (inside) AS row_count,
       count(*) FILTER (entry_date IS NULL) AS undated_rows
FROM placed
GROUP BY tenant_id, nom, base
