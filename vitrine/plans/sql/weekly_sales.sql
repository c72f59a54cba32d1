-- uses: latest_catalog, calendar, accepted_sales
SELECT *, lag(revenue) OVER w AS prev_revenue, lag(profit) OVER w AS prev_profit
FROM (
  SELECT c.year, c.week, CAST(c.full_date - (c.weekday - 1) * INTERVAL 1 DAY AS DATE) AS week_start,
         count(*) AS line_count, sum(s.quantity) AS quantity, sum(s.revenue) AS revenue, sum(s.cost) AS cost,
         sum(s.profit) AS profit,
         CASE WHEN count(s.margin) > 0 THEN
           CAST(sign(sum(CAST(s.margin * 100 AS BIGINT))) * ((2 * abs(sum(CAST(s.margin * 100 AS BIGINT))) + count(s.margin)) // (2 * count(s.margin))) AS DECIMAL(38,0)) / 100
         END AS avg_margin
  FROM accepted_sales s JOIN calendar c ON c.date_key = s.date_key
  GROUP BY 1, 2, 3
)
WINDOW w AS (ORDER BY year, week, week_start)
