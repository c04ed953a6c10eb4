SELECT 'stored' AS origin, row_id AS source_id, 0 AS entry_no, tenant_id, nom, date_text,
       NULL::VARCHAR AS reference, produit, quantite, prix_unitaire, remise, prix_unitaire_remise,
       total, solde
FROM product_rows
UNION ALL BY NAME
SELECT 'batch' AS origin, batch_id AS source_id, entry_no::INTEGER AS entry_no, tenant_id, nom,
       entry.*
FROM (SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS entry_no
      FROM (SELECT DISTINCT * FROM product_batches))
WHERE entry IS NOT NULL
