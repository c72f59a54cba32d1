-- uses: latest_catalog, calendar, accepted_sales, warehouse_products
SELECT s.store_id, p.category_name, grouping(s.store_id) = 1 AS all_stores, grouping(p.category_name) = 1 AS all_categories,
       sum(s.quantity) AS quantity, sum(s.revenue) AS revenue, sum(s.profit) AS profit
FROM accepted_sales s JOIN warehouse_products p ON p.product_id = s.product_id
GROUP BY CUBE (s.store_id, p.category_name)
