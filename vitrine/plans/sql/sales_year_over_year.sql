-- uses: latest_catalog, calendar, accepted_sales, sales_days
SELECT a.iso_year, a.iso_week, a.revenue, b.revenue AS revenue_prior_year,
       CASE WHEN b.revenue IS NULL OR b.revenue = 0 THEN NULL ELSE
         CAST(sign(CAST((a.revenue - b.revenue) * 100 AS BIGINT)) * sign(CAST(b.revenue * 100 AS BIGINT))
              * ((2 * abs(CAST((a.revenue - b.revenue) * 100 AS HUGEINT)) * 10000 + abs(CAST(b.revenue * 100 AS BIGINT)))
                 // (2 * abs(CAST(b.revenue * 100 AS BIGINT)))) AS DECIMAL(38,0)) / 100 END AS yoy_percent
FROM (SELECT CAST(isoyear(day) AS INTEGER) AS iso_year, CAST(weekofyear(day) AS INTEGER) AS iso_week, sum(revenue) AS revenue
      FROM sales_days GROUP BY 1, 2) a
LEFT JOIN (SELECT CAST(isoyear(day) AS INTEGER) AS iso_year, CAST(weekofyear(day) AS INTEGER) AS iso_week, sum(revenue) AS revenue
      FROM sales_days GROUP BY 1, 2) b ON b.iso_year = a.iso_year - 1 AND b.iso_week = a.iso_week
