-- uses: ledger_movements
SELECT trim(regexp_replace(regexp_replace(lower(libelle), '[0-9]+', '#', 'g'),
                           '[\t-\r\x85\pZ]+', ' ', 'g')) AS wording,
       count(*) AS row_count,
       count(DISTINCT tenant_id) AS tenant_count,
       sum(total)::DECIMAL(28, 2) AS total_sum,
       max(is_payment::INTEGER + is_return::INTEGER + is_credit::INTEGER + in_sales_total::INTEGER)
           AS class_count
FROM ledger_movements
GROUP BY wording
