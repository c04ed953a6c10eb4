-- uses: customer_contacts, account_summary
SELECT tenant_id,
       nom,
       count(*) AS key_count,
       string_agg(card.client_key, ',' ORDER BY card.client_key) AS client_keys,
       any_value(customer_keys.client_key) AS stored_key,
       any_value(closing_computed) AS balance_at_stake
FROM customer_contacts card
LEFT JOIN customer_keys USING (tenant_id, nom)
LEFT JOIN account_summary USING (tenant_id, nom)
GROUP BY tenant_id, nom
HAVING key_count > 1
