SELECT id AS customer_id, name AS customer_name, cpf_cnpj AS tax_id, email, phone, address,
       CASE length(cpf_cnpj) WHEN 11 THEN 'Pessoa Física' WHEN 14 THEN 'Pessoa Jurídica' ELSE 'Não Classificado' END AS customer_type
FROM shoppers QUALIFY row_number() OVER (PARTITION BY id, cpf_cnpj ORDER BY _row_pos DESC) = 1
