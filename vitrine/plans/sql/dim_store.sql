SELECT id AS store_id, name AS store_name, address AS store_address
FROM shops QUALIFY row_number() OVER (PARTITION BY id ORDER BY _row_pos DESC) = 1
