-- uses: latest_catalog, current_sales, current_sale_lines
SELECT store_id, sum(revenue) AS revenue FROM current_sale_lines GROUP BY store_id
