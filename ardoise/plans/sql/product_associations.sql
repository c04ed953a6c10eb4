-- uses: product_append
WITH baskets AS (
    SELECT DISTINCT
           (tenant_id, nom, reference) AS basket,
           trim(regexp_replace(lower(produit), '[\t-\r\x85\pZ]+', ' ', 'g')) AS product
    FROM product_append
    WHERE reference IS NOT NULL AND product <> ''
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY product) AS holding, count(DISTINCT basket) OVER () AS n
    FROM baskets
)
SELECT a.product AS product_a,
       b.product AS product_b,
       count(*) AS basket_count,
       basket_count / a.holding AS confidence,
       confidence / (b.holding / b.n) AS lift
FROM counted a
JOIN counted b ON a.basket = b.basket AND a.product <> b.product
GROUP BY a.product, b.product, a.holding, b.holding, b.n
HAVING basket_count >= 3
