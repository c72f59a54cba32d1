-- uses: latest_catalog, calendar, accepted_sales, sales_days
SELECT weekday, is_weekend, count(DISTINCT day) AS days, count(*) AS line_count, sum(quantity) AS quantity,
       sum(revenue) AS revenue, CAST(sum(revenue) AS DOUBLE) / count(DISTINCT day) AS revenue_per_day
FROM sales_days GROUP BY 1, 2
