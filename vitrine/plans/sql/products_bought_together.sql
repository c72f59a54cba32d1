-- uses: latest_catalog, calendar, accepted_sales
SELECT product_a, product_b, sales_together, sales_a, sales_b, CAST(sales_together AS DOUBLE) * (SELECT count(DISTINCT sale_id) FROM accepted_sales) / (sales_a * sales_b) AS lift
FROM (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(DISTINCT a.sale_id) AS sales_together
  FROM accepted_sales a JOIN accepted_sales b ON a.sale_id = b.sale_id AND a.product_id < b.product_id
  GROUP BY ALL
)
JOIN (SELECT product_id AS product_a, count(DISTINCT sale_id) AS sales_a FROM accepted_sales GROUP BY 1) USING (product_a)
JOIN (SELECT product_id AS product_b, count(DISTINCT sale_id) AS sales_b FROM accepted_sales GROUP BY 1) USING (product_b)
