SELECT tenant_id, nom, client_key
FROM customer_keys
