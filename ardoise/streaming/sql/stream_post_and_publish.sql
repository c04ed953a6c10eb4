-- uses: statement_refresh, closing_upsert
SELECT *
FROM (SELECT * EXCLUDE (statement_id) FROM statement_refresh
      UNION ALL BY NAME
      SELECT tenant_id, nom, 0 AS seq, solde FROM closing_upsert)
SEMI JOIN pharmacies USING (tenant_id)
