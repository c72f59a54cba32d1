-- uses: latest_catalog, current_sales
SELECT product_id, count(*) AS item_count, avg(d) AS avg_discount_percent, max(d) AS max_discount_percent,
       count(*) FILTER (WHERE paid > list) AS above_catalogue
FROM (SELECT it.product_id, CAST(it.unit_price AS DECIMAL(20,2)) AS paid, CAST(c.sale_price AS DECIMAL(10,2)) AS list,
             CAST(CAST(c.sale_price AS DECIMAL(10,2)) - CAST(it.unit_price AS DECIMAL(20,2)) AS DOUBLE) * 100.0
               / CAST(CAST(c.sale_price AS DECIMAL(10,2)) AS DOUBLE) AS d
      FROM (SELECT unnest(items) AS it FROM current_sales) JOIN latest_catalog c ON c.id = it.product_id
      WHERE it.unit_price IS NOT NULL AND CAST(c.sale_price AS DECIMAL(10,2)) > 0)
GROUP BY 1
