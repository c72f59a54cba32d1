-- uses: latest_catalog, calendar, accepted_sales, warehouse_products
SELECT p.product_sk, p.product_id, p.product_name, p.category_name, sum(s.quantity) AS quantity, sum(s.revenue) AS revenue,
       sum(s.profit) AS profit, count(*) AS line_count
FROM accepted_sales s JOIN warehouse_products p ON p.product_id = s.product_id
GROUP BY 1, 2, 3, 4
