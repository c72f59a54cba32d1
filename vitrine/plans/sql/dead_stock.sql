-- uses: latest_catalog, calendar, accepted_sales, sales_days, warehouse_stock, warehouse_stores, warehouse_products
SELECT f.stock_id, f.store_id, f.product_id, f.closing_qty AS quantity, CAST(f.closing_value AS DECIMAL(20,2)) AS stock_value,
       l.last_sale_day
FROM (SELECT * FROM warehouse_stock QUALIFY rank() OVER (PARTITION BY store_id, product_id ORDER BY date_key DESC) = 1) f
LEFT JOIN (SELECT store_id, product_id, max(day) AS last_sale_day FROM sales_days WHERE day <= DATE '2025-06-30' GROUP BY 1, 2) l
  ON l.store_id = f.store_id AND l.product_id = f.product_id
WHERE f.closing_qty > 0 AND (l.last_sale_day IS NULL OR l.last_sale_day < DATE '2025-06-30' - INTERVAL 89 DAY)
