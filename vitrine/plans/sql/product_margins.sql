SELECT id AS product_id, CAST(sale_price AS DECIMAL(10,2)) AS sale_price, CAST(cost_price AS DECIMAL(10,2)) AS cost_price,
       CAST(sale_price AS DECIMAL(10,2)) - CAST(cost_price AS DECIMAL(10,2)) AS gross_margin,
       CASE WHEN sale_price IS NULL OR CAST(sale_price AS DECIMAL(10,2)) = 0 OR cost_price IS NULL THEN NULL ELSE
         CAST(sign(CAST(sale_price AS DECIMAL(10,2)) - CAST(cost_price AS DECIMAL(10,2))) * sign(CAST(sale_price AS DECIMAL(10,2)))
              * ((2 * abs(CAST((CAST(sale_price AS DECIMAL(10,2)) - CAST(cost_price AS DECIMAL(10,2))) * 100 AS HUGEINT)) * 10000
                  + abs(CAST(CAST(sale_price AS DECIMAL(10,2)) * 100 AS BIGINT)))
                 // (2 * abs(CAST(CAST(sale_price AS DECIMAL(10,2)) * 100 AS BIGINT)))) AS DECIMAL(38,0)) / 100 END AS margin_percent
FROM product_catalog
