-- uses: account_lineage
WITH booked AS (
    SELECT tenant_id, nom, count(*) AS row_count, max(row_id) AS last_row_id,
           arg_max(solde, row_id) AS last_solde
    FROM ledger_rows
    GROUP BY ALL
), itemised AS (
    SELECT tenant_id, nom, count(*) AS line_count
    FROM product_rows
    WHERE nom IS NOT NULL
    GROUP BY ALL
), held AS (
    FROM booked
    FULL JOIN closing_balances USING (tenant_id, nom)
    FULL JOIN itemised USING (tenant_id, nom)
)
SELECT tenant_id,
       nom,
       CASE WHEN lineage_key IS NULL THEN 'no_key'
            WHEN NOT unambiguous THEN 'ambiguous'
            WHEN row_number() OVER rivals > 1 THEN 'superseded'
            ELSE 'moved' END AS status,
       if(unambiguous, lineage_key, NULL) AS client_key,
       coalesce(row_count, 0) AS ledger_count,
       coalesce(line_count, 0) AS product_count,
       last_solde,
       solde AS closing
FROM held
LEFT JOIN account_lineage USING (tenant_id, nom)
WINDOW rivals AS (PARTITION BY tenant_id, lineage_key ORDER BY last_row_id DESC NULLS LAST, nom)
