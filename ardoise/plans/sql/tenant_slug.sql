SELECT tenant_id,
       replace(replace(login_email, '@', '_at_'), '.', '_') AS slug,
       'pharmacie_' || slug || '.db' AS store_name,
       count(*) OVER (PARTITION BY slug) AS tenant_count,
       tenant_count > 1 AS collides
FROM pharmacies
