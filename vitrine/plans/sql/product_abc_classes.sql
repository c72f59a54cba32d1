-- uses: latest_catalog, calendar, accepted_sales
SELECT product_id, revenue, (CAST(before AS DOUBLE) + CAST(revenue AS DOUBLE)) / CAST(total AS DOUBLE) AS cumulative_share,
       CASE WHEN CAST(before AS DOUBLE) / CAST(total AS DOUBLE) < 0.80 THEN 'A'
            WHEN CAST(before AS DOUBLE) / CAST(total AS DOUBLE) < 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM (SELECT product_id, revenue,
             COALESCE(sum(revenue) OVER (ORDER BY revenue DESC, product_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before,
             sum(revenue) OVER () AS total
      FROM (SELECT product_id, sum(revenue) AS revenue FROM accepted_sales GROUP BY 1))
