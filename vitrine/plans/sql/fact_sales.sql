-- uses: latest_catalog, current_sales, current_sale_lines
SELECT sale_id, CAST(line_no AS INTEGER) AS line_no, date_key, store_id, customer_id, product_id, quantity,
       CAST(unit_price AS DECIMAL(10,2)) AS unit_price, revenue, CAST(unit_cost AS DECIMAL(10,2)) AS unit_cost,
       cost, profit, CASE WHEN revenue > 0 THEN CAST(profit AS DOUBLE) / CAST(revenue AS DOUBLE) END AS margin
FROM current_sale_lines
