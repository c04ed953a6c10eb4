WITH widened AS (
    SELECT *,
           coalesce(remise, 0) AS discount,
           prix_unitaire::DECIMAL(24, 4) AS gross,
           prix_unitaire_remise::DECIMAL(24, 4) AS net
    FROM product_rows
)
SELECT row_id,
       tenant_id,
       nom,
       produit,
       CASE WHEN quantite IS NULL OR gross IS NULL OR net IS NULL OR total IS NULL THEN 'incomplete'
            WHEN discount NOT BETWEEN 0 AND 100 THEN 'bad_discount'
            WHEN abs(100 * net - gross * (100 - discount)) > 1 THEN 'net_price'
            WHEN abs(total - quantite * net) > 0.01 THEN 'line_total' END AS fault
FROM widened
WHERE fault IS NOT NULL
