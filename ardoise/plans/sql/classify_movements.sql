-- uses: parse_lines
SELECT statement_id,
       line_no,
       libelle,
       contains(lower(libelle), 'paiement') AS is_payment,
       contains(lower(libelle), 'retour') AS is_return,
       contains(lower(libelle), 'avoir') AS is_credit,
       contains(lower(libelle), 'vente') AS has_sale_word,
       CASE WHEN is_payment THEN 'payment'
            WHEN is_return THEN 'return'
            WHEN is_credit THEN 'credit'
            ELSE 'other' END AS kind,
       if(kind = 'other', abs(raw_total), -abs(raw_total)) AS total
FROM parse_lines
