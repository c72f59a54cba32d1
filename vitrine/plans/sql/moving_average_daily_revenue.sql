-- uses: latest_catalog, calendar, accepted_sales, sales_days
SELECT a.store_id, a.day, a.revenue,
       (SELECT CAST(sum(b.revenue) AS DOUBLE) FROM (SELECT store_id, day, sum(revenue) AS revenue FROM sales_days GROUP BY 1, 2) b
        WHERE b.store_id IS NOT DISTINCT FROM a.store_id AND b.day BETWEEN a.day - INTERVAL 6 DAY AND a.day) / 7 AS avg_7d
FROM (SELECT store_id, day, sum(revenue) AS revenue FROM sales_days GROUP BY 1, 2) a
