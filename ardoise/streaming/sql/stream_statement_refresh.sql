-- uses: latest_statements, statement_refresh, closing_upsert
WITH ledgers AS (
    SELECT tenant_id, nom, count(*) AS n, sum(total) AS moved, arg_max(solde, seq) AS last_solde
    FROM statement_refresh
    GROUP BY tenant_id, nom
)
SELECT tenant_id,
       nom,
       chosen.statement_id,
       coalesce(n, 0) AS row_count,
       coalesce(moved, 0)::DECIMAL(28, 2) AS total_sum,
       last_solde,
       solde AS closing
FROM (FROM latest_statements WHERE usable_count > 0) chosen
FULL JOIN ledgers USING (tenant_id, nom)
FULL JOIN closing_upsert USING (tenant_id, nom)
