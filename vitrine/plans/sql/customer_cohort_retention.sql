-- uses: latest_catalog, calendar, accepted_sales, sales_days
SELECT a.cohort_month, a.months_since, a.active, c.cohort_size, a.active / c.cohort_size AS retention
FROM (SELECT cohort_month, CAST(datediff('month', cohort_month, month) AS INTEGER) AS months_since, count(DISTINCT customer_id) AS active
      FROM (SELECT DISTINCT customer_id, CAST(date_trunc('month', day) AS DATE) AS month,
                   min(CAST(date_trunc('month', day) AS DATE)) OVER (PARTITION BY customer_id) AS cohort_month FROM sales_days)
      GROUP BY 1, 2) a
JOIN (SELECT cohort_month, count(*) AS cohort_size FROM
      (SELECT customer_id, min(CAST(date_trunc('month', day) AS DATE)) AS cohort_month FROM sales_days GROUP BY 1) GROUP BY 1) c
  ON c.cohort_month = a.cohort_month
