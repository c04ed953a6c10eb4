-- uses: named_product_lines
SELECT product, count(*) AS line_estimate, (sum(count(*)) OVER ())::BIGINT AS all_lines
FROM named_product_lines
GROUP BY product
QUALIFY 100 * line_estimate >= all_lines
