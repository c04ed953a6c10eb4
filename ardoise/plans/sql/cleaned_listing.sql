SELECT DISTINCT
       crawl_id,
       page_no,
       row_no,
       tenant_id,
       seen_at,
       trim(regexp_replace(nom, '[\t-\r\x85\pZ]+', ' ', 'g')) AS nom,
       nullif(regexp_extract(url, '/customer/([0-9]+)/', 1), '') AS client_key,
       CASE WHEN contains(email, '@')
            THEN lower(trim(regexp_replace(email, '[\t-\r\x85\pZ]+', ' ', 'g'))) END AS email,
       CASE WHEN regexp_matches(telephone, '(?s)([0-9].*){8}')
             AND regexp_matches(telephone, '[1-9]')
            THEN regexp_replace(telephone, '[^0-9]', '', 'g') END AS telephone,
       nullif(lower(trim(regexp_replace(organisme, '[\t-\r\x85\pZ]+', ' ', 'g'))), '') AS organisme,
       CASE WHEN regexp_matches(immatriculation, '[1-9]')
            THEN upper(regexp_replace(immatriculation, '[^A-Za-z0-9]', '', 'g'))
            END AS immatriculation
FROM directory_listing
