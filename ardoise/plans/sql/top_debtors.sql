-- uses: ledger_movements
WITH debtors AS (
    SELECT tenant_id,
           nom,
           arg_max(solde, row_id) AS balance,
           max(entry_date) FILTER (is_payment) AS last_payment_date
    FROM ledger_movements
    GROUP BY tenant_id, nom
    HAVING balance > 0
)
SELECT tenant_id,
       (row_number() OVER (PARTITION BY tenant_id ORDER BY balance DESC, nom))::INTEGER AS rank_no,
       nom,
       balance,
       balance::DOUBLE / (sum(balance) OVER (PARTITION BY tenant_id))::DOUBLE AS debt_share,
       last_payment_date
FROM debtors
QUALIFY rank_no <= 10
