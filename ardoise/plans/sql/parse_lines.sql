-- uses: dated_lines
SELECT statement_id,
       line_no,
       parts.day AS date_text,
       CASE WHEN parts.day NOT LIKE '0000%' THEN try_cast(parts.day AS DATE) END AS entry_date,
       regexp_replace(parts.label, '^- [\t-\r\x85\pZ]*', '') AS libelle,
       replace(parts.amount, ',', '.')::DECIMAL(18, 2) AS raw_total,
       replace(replace(parts.balance, ' ', ''), ',', '.')::DECIMAL(18, 2) AS printed_balance
FROM dated_lines
WHERE parts.day <> ''
