SELECT *, trim(regexp_replace(lower(produit), '[\t-\r\x85\pZ]+', ' ', 'g')) AS product
FROM product_rows
WHERE product <> ''
