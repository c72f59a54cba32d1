-- uses: latest_catalog, calendar, accepted_sales, sales_days
SELECT year, week, week_start, revenue, profit, prev_revenue, prev_profit,
       CASE WHEN prev_revenue IS NULL OR prev_revenue = 0 THEN NULL ELSE
         CAST(sign(CAST((revenue - prev_revenue) * 100 AS BIGINT)) * sign(CAST(prev_revenue * 100 AS BIGINT))
              * ((2 * abs(CAST((revenue - prev_revenue) * 100 AS HUGEINT)) * 10000 + abs(CAST(prev_revenue * 100 AS BIGINT)))
                 // (2 * abs(CAST(prev_revenue * 100 AS BIGINT)))) AS DECIMAL(38,0)) / 100 END AS growth_percent
FROM (
  SELECT *, lag(revenue) OVER w AS prev_revenue, lag(profit) OVER w AS prev_profit
  FROM (SELECT year, week, CAST(day - (weekday - 1) * INTERVAL 1 DAY AS DATE) AS week_start,
               sum(revenue) AS revenue, sum(profit) AS profit
        FROM sales_days GROUP BY 1, 2, 3)
  WINDOW w AS (ORDER BY year, week, week_start)
)
