SELECT p.id AS product_id, p.name AS product_name, p.description AS product_description, p.category_id,
       g.name AS category_name, g.description AS category_description,
       CAST(p.sale_price AS DECIMAL(10,2)) AS sale_price, CAST(p.cost_price AS DECIMAL(10,2)) AS cost_price, p.active
FROM product_catalog p LEFT JOIN product_groups g ON g.id = p.category_id
