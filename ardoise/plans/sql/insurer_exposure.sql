-- uses: account_summary, customer_contacts
SELECT tenant_id,
       coalesce(organisme, 'UNKNOWN') AS insurer,
       count(*) AS account_count,
       count(*) FILTER (closing_computed > 0) AS debtor_count,
       sum(greatest(closing_computed, 0))::DECIMAL(28, 2) AS receivable,
       sum(least(closing_computed, 0))::DECIMAL(28, 2) AS prepaid
FROM account_summary
LEFT JOIN customer_keys USING (tenant_id, nom)
LEFT JOIN customer_contacts USING (tenant_id, client_key)
GROUP BY tenant_id, insurer
