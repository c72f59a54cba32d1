SELECT p.id AS product_id, p.name AS product_name, p.category_id, g.g.n AS category_name, g.g.d AS category_description,
       CAST(p.sale_price AS DECIMAL(10,2)) AS sale_price, CAST(p.cost_price AS DECIMAL(10,2)) AS cost_price,
       CAST(p.sale_price AS DECIMAL(10,2)) - CAST(p.cost_price AS DECIMAL(10,2)) AS gross_margin,
       CASE WHEN p.sale_price IS NULL OR CAST(p.sale_price AS DECIMAL(10,2)) = 0 OR p.cost_price IS NULL THEN NULL ELSE
         CAST(sign(CAST(p.sale_price AS DECIMAL(10,2)) - CAST(p.cost_price AS DECIMAL(10,2))) * sign(CAST(p.sale_price AS DECIMAL(10,2)))
              * ((2 * abs(CAST((CAST(p.sale_price AS DECIMAL(10,2)) - CAST(p.cost_price AS DECIMAL(10,2))) * 100 AS HUGEINT)) * 10000
                  + abs(CAST(CAST(p.sale_price AS DECIMAL(10,2)) * 100 AS BIGINT)))
                 // (2 * abs(CAST(CAST(p.sale_price AS DECIMAL(10,2)) * 100 AS BIGINT)))) AS DECIMAL(38,0)) / 100 END AS margin_percent,
       p.active
FROM (SELECT * FROM product_catalog QUALIFY row_number() OVER (PARTITION BY id ORDER BY _row_pos DESC) = 1) p
LEFT JOIN (SELECT id, min({'n': name, 'd': description}) AS g FROM product_groups GROUP BY id) g ON g.id = p.category_id
