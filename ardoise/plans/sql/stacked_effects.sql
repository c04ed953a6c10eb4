-- uses: ledger_movements
WITH effects AS (
    SELECT tenant_id, nom, seq, entry_date, effect FROM ledger_movements
    UNION ALL
    SELECT tenant_id, nom, 0, NULL, base FROM ledger_movements WHERE seq = 1
)
SELECT *,
       sum(abs(effect)) OVER (PARTITION BY tenant_id, nom, sign(effect) ORDER BY seq) AS high,
       high - abs(effect) AS low
FROM effects
