-- uses: stripped_lines
WITH tagged AS (
    SELECT statement_id,
           line_no,
           lower(line_text) AS lowered,
           starts_with(regexp_replace(lowered, '[\t-\r\x85\pZ]+', ' ', 'g'),
                       'date transaction n° libellé total solde') AS is_header,
           regexp_extract(line_text, '[0-9]+[ ,]?[0-9]{0,3}[.,][0-9]+') AS printed,
           try_cast(replace(replace(printed, ' ', ''), ',', '.') AS DECIMAL(17, 2)) AS stated
    FROM stripped_lines
), up_to_closing AS (
    SELECT *,
           min(line_no) FILTER (contains(lowered, 'solde final') AND NOT is_header)
               OVER (PARTITION BY statement_id) AS closing_no
    FROM tagged
    QUALIFY closing_no IS NULL OR line_no <= closing_no
)
SELECT statement_id,
       min(line_no) FILTER (is_header) AS header_no,
       closing_no,
       coalesce(arg_max(stated, line_no) FILTER (contains(lowered, 'solde initial')),
                0)::DECIMAL(18, 2) AS opening,
       (max(stated) FILTER (line_no = closing_no))::DECIMAL(18, 2) AS closing
FROM up_to_closing
GROUP BY statement_id, closing_no
