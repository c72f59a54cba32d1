SELECT row_number() OVER (ORDER BY first_day, id) AS customer_sk, id AS customer_id, name AS customer_name,
       first_tax_id AS tax_id, email, phone, address,
       CASE length(cpf_cnpj) WHEN 11 THEN 'Pessoa Física' WHEN 14 THEN 'Pessoa Jurídica' ELSE 'Não Classificado' END AS customer_type,
       _ingested_at AS loaded_at
FROM (
  SELECT *, min(CAST(_ingested_at AS DATE)) OVER (PARTITION BY id) AS first_day,
         first(cpf_cnpj ORDER BY CAST(_ingested_at AS DATE), _row_pos DESC) OVER (PARTITION BY id) AS first_tax_id
  FROM shoppers
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY CAST(_ingested_at AS DATE) DESC, _row_pos DESC) = 1
)
