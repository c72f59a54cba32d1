SELECT s.id AS store_id, s.name AS store_name, p.name AS supplier_name, p.cnpj AS supplier_cnpj
FROM (SELECT * FROM shops QUALIFY row_number() OVER (PARTITION BY id ORDER BY _row_pos DESC) = 1) s
LEFT JOIN providers p ON p.id = s.id
