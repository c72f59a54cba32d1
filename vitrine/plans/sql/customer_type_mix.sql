-- uses: latest_catalog, calendar, accepted_sales, warehouse_customers
SELECT customer_type, customers, line_count, revenue,
       CASE WHEN total = 0 THEN NULL ELSE
         CAST(sign(CAST(revenue * 100 AS BIGINT)) * sign(CAST(total * 100 AS BIGINT))
              * ((2 * abs(CAST(revenue * 100 AS HUGEINT)) * 10000 + abs(CAST(total * 100 AS BIGINT))) // (2 * abs(CAST(total * 100 AS BIGINT))))
         AS DECIMAL(38,0)) / 100 END AS revenue_share_percent
FROM (SELECT c.customer_type, count(DISTINCT s.customer_id) AS customers, count(*) AS line_count, sum(s.revenue) AS revenue,
             sum(sum(s.revenue)) OVER () AS total
      FROM accepted_sales s JOIN warehouse_customers c ON c.customer_id = s.customer_id GROUP BY 1)
