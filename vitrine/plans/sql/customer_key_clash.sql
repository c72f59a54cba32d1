WITH d AS (SELECT id, cpf_cnpj FROM shoppers QUALIFY row_number() OVER (PARTITION BY id, cpf_cnpj ORDER BY _row_pos DESC) = 1)
SELECT 'customer_id' AS kind, CAST(id AS VARCHAR) AS key_value, count(*) AS row_count, [id] AS customer_ids
FROM d GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'tax_id', cpf_cnpj, count(*), list_sort(list_distinct(list(id)))
FROM d WHERE cpf_cnpj IS NOT NULL GROUP BY cpf_cnpj HAVING count(DISTINCT id) > 1
