WITH listed(table_name, column_names) AS (
    VALUES ('client_keys', ['nom', 'client_key']),
           ('simple_transactions', ['nom', 'date', 'reference', 'libelle', 'total', 'solde']),
           ('solde_final', ['nom', 'solde']),
           ('detailed_transactions',
            ['nom', 'date', 'reference', 'produit', 'quantite', 'prix_unitaire', 'remise',
             'prix_unitaire_remise', 'total', 'solde'])
), held(tenant_id, table_name, cells) AS (
    SELECT tenant_id, 'client_keys', [nom, client_key] FROM customer_keys
    UNION ALL
    SELECT tenant_id, 'simple_transactions',
           [nom, date_text, reference, libelle, total::TEXT, solde::TEXT]
    FROM ledger_rows
    UNION ALL
    SELECT tenant_id, 'solde_final', [nom, solde::TEXT] FROM closing_balances
    UNION ALL
    SELECT tenant_id, 'detailed_transactions',
           [nom, date_text, reference, produit, quantite::TEXT, prix_unitaire::TEXT, remise::TEXT,
            prix_unitaire_remise::TEXT, total::TEXT, solde::TEXT]
    FROM (FROM product_rows UNION ALL BY NAME SELECT NULL::TEXT AS reference WHERE false)
)
SELECT tenant_id, table_name, column_name, column_no::INTEGER AS column_no,
       count(cells) AS row_count,
       count(cells) - count(cells[column_no]) AS null_count,
       count(DISTINCT cells[column_no]) AS distinct_count
FROM (SELECT tenant_id, table_name, unnest(column_names) AS column_name,
             generate_subscripts(column_names, 1) AS column_no
      FROM pharmacies, listed)
LEFT JOIN held USING (tenant_id, table_name)
GROUP BY ALL
