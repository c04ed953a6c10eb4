-- uses: ledger_movements
WITH daily AS (
    SELECT *,
           abs(total) AS amount,
           sum(amount) FILTER (is_payment) OVER (PARTITION BY tenant_id, nom, date_text) AS paid
    FROM ledger_movements
), ruled AS (
    SELECT *,
           if(is_relief, -amount, amount) AS new_total,
           is_payment AND (
               bool_or(is_return OR is_credit) OVER (PARTITION BY tenant_id, nom, date_text, amount)
               OR bool_or(is_return AND amount = paid) OVER (PARTITION BY tenant_id, nom, date_text)
           ) AS suppressed
    FROM daily
)
SELECT row_id,
       tenant_id,
       nom,
       new_total,
       suppressed,
       (sum(CASE WHEN seq = 1 THEN solde WHEN suppressed THEN 0 ELSE new_total END)
           OVER (PARTITION BY tenant_id, nom ORDER BY row_id))::DECIMAL(28, 2) AS new_solde,
       new_total <> total OR new_solde <> solde AS changed
FROM ruled
