-- uses: cleaned_listing
SELECT tenant_id, client_key, nom, email, telephone, organisme, immatriculation
FROM cleaned_listing
WHERE client_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tenant_id, client_key
                           ORDER BY crawl_id DESC, page_no DESC, row_no DESC) = 1
