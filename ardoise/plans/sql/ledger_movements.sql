SELECT *,
       row_number() OVER account AS seq,
       CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             AND date_text NOT LIKE '0000%'
            THEN try_cast(date_text AS DATE) END AS entry_date,
       first_value(solde::DECIMAL(28, 2) - total) OVER account AS base,
       coalesce(solde::DECIMAL(28, 2) - lag(solde) OVER account, total) AS effect,
       contains(lower(libelle), 'paiement') AS is_payment,
       contains(lower(libelle), 'retour') AS is_return,
       contains(lower(libelle), 'avoir') AS is_credit,
       is_payment OR is_return OR is_credit AS is_relief,
       contains(lower(libelle), 'vente') AND NOT is_payment AND NOT is_return AS in_sales_total,
       in_sales_total AND NOT is_credit AS is_sale
FROM ledger_rows
WINDOW account AS (PARTITION BY tenant_id, nom ORDER BY row_id)
