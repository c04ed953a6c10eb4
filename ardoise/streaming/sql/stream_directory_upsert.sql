-- uses: directory_upsert
SELECT tenant_id, nom, client_key, crawl_id
FROM directory_upsert
