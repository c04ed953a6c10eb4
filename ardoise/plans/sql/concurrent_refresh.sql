-- uses: directory_refresh, refreshed_ledger, refreshed_closings
SELECT tenant_id,
       coalesce(entries, 0) AS directory_count,
       coalesce(movements, 0) AS ledger_count,
       coalesce(closings, 0) AS closing_count,
       coalesce(moved, 0)::DECIMAL(28, 2) AS ledger_sum,
       coalesce(owed, 0)::DECIMAL(28, 2) AS closing_sum
FROM pharmacies
LEFT JOIN (SELECT tenant_id, count(*) AS entries FROM directory_refresh GROUP BY ALL)
    USING (tenant_id)
LEFT JOIN (SELECT tenant_id, count(*) AS movements, sum(total) AS moved
           FROM refreshed_ledger GROUP BY ALL) USING (tenant_id)
LEFT JOIN (SELECT tenant_id, count(*) AS closings, sum(solde) AS owed
           FROM refreshed_closings GROUP BY ALL) USING (tenant_id)
