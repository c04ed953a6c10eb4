-- uses: stacked_effects, payment_allocation, account_summary
WITH rests AS (
    SELECT tenant_id,
           nom,
           DATE '2024-12-31' - entry_date AS age,
           effect - coalesce(sum(amount), 0) AS rest
    FROM (SELECT *, seq AS charge_no FROM stacked_effects WHERE effect > 0)
    LEFT JOIN payment_allocation USING (tenant_id, nom, charge_no)
    GROUP BY tenant_id, nom, charge_no, entry_date, effect
)
SELECT tenant_id,
       nom,
       closing_computed AS balance,
       sum(if(age <= 30, rest, 0))::DECIMAL(28, 2) AS due_0_30,
       sum(if(age BETWEEN 31 AND 60, rest, 0))::DECIMAL(28, 2) AS due_31_60,
       sum(if(age BETWEEN 61 AND 90, rest, 0))::DECIMAL(28, 2) AS due_61_90,
       sum(if(age > 90, rest, 0))::DECIMAL(28, 2) AS due_over_90,
       sum(if(age IS NULL, rest, 0))::DECIMAL(28, 2) AS due_undated
FROM account_summary
JOIN rests USING (tenant_id, nom)
WHERE closing_computed > 0
GROUP BY tenant_id, nom, closing_computed
