-- uses: latest_catalog, calendar, accepted_sales, warehouse_sales_keys, warehouse_stores, warehouse_products
SELECT k.sale_sk, k.date_key, s.store_sk, c.customer_sk, p.product_sk
FROM warehouse_sales_keys k
LEFT JOIN warehouse_stores s ON s.store_id = k.store_id
LEFT JOIN (SELECT row_number() OVER (ORDER BY first_day, id) AS customer_sk, id AS customer_id
           FROM (SELECT id, min(CAST(_ingested_at AS DATE)) AS first_day FROM shoppers GROUP BY id)) c ON c.customer_id = k.customer_id
LEFT JOIN warehouse_products p ON p.product_id = k.product_id
