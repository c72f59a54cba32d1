-- uses: latest_catalog, calendar, accepted_sales, sales_days
SELECT *, CAST(rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS revenue_rank
FROM (SELECT customer_id, count(DISTINCT sale_id) AS sale_count, sum(revenue) AS revenue, min(day) AS first_day, max(day) AS last_day
      FROM sales_days GROUP BY 1)
