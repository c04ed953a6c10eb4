-- uses: ledger_movements
WITH standing AS (
    SELECT d.tenant_id, d.entry_date, base + sum(effect) AS balance
    FROM (SELECT DISTINCT tenant_id, entry_date FROM ledger_movements) d
    JOIN ledger_movements m ON m.tenant_id = d.tenant_id AND m.entry_date <= d.entry_date
    GROUP BY d.tenant_id, d.entry_date, nom, base
)
SELECT tenant_id,
       entry_date,
       sum(greatest(balance, 0))::DECIMAL(28, 2) AS receivable,
       sum(least(balance, 0))::DECIMAL(28, 2) AS prepaid,
       count(*) FILTER (balance > 0) AS debtor_count
FROM standing
GROUP BY tenant_id, entry_date
