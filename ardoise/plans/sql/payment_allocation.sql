-- uses: stacked_effects
SELECT tenant_id,
       nom,
       charge.seq AS charge_no,
       relief.seq AS relief_no,
       (least(charge.high, relief.high) - greatest(charge.low, relief.low))::DECIMAL(28, 2)
           AS amount,
       (relief.entry_date - charge.entry_date)::INTEGER AS days_to_settle
FROM stacked_effects charge
JOIN stacked_effects relief USING (tenant_id, nom)
WHERE charge.effect > 0 AND relief.effect < 0
  AND charge.low < relief.high AND relief.low < charge.high
