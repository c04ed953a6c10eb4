-- uses: refreshed_entries
SELECT tenant_id, nom, coalesce(closing, solde) AS solde
FROM closing_balances
FULL JOIN (FROM refreshed_entries WHERE closing IS NOT NULL) USING (tenant_id, nom)
