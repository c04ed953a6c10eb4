-- uses: named_product_lines
WITH sold AS (
    SELECT tenant_id,
           year(try_cast(date_text AS DATE))::INTEGER AS year_no,
           product,
           coalesce(sum(total), 0)::DECIMAL(28, 2) AS revenue,
           coalesce(sum(quantite), 0)::DECIMAL(28, 3) AS quantity,
           count(DISTINCT nom) AS buyer_count
    FROM named_product_lines
    WHERE regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND year_no > 0
    GROUP BY tenant_id, year_no, product
)
SELECT tenant_id,
       year_no,
       (row_number() OVER (PARTITION BY tenant_id, year_no ORDER BY revenue DESC, product))::INTEGER
           AS rank_no,
       product,
       revenue,
       quantity,
       buyer_count
FROM sold
QUALIFY rank_no <= 10
