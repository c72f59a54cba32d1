-- uses: latest_catalog, daily_snapshot
SELECT t.store_id, t.product_id, t.days, t.zero_days, CAST(COALESCE(r.longest, 0) AS INTEGER) AS longest_zero_run, t.first_zero_day
FROM (SELECT store_id, product_id, count(*) AS days, count(*) FILTER (WHERE closing_qty <= 0) AS zero_days,
             min(snapshot_date) FILTER (WHERE closing_qty <= 0) AS first_zero_day
      FROM daily_snapshot GROUP BY 1, 2) t
LEFT JOIN (SELECT store_id, product_id, max(n) AS longest FROM (
             SELECT store_id, product_id, island, count(*) AS n FROM (
               SELECT *, sum(CASE WHEN closing_qty > 0 THEN 1 ELSE 0 END) OVER (PARTITION BY store_id, product_id ORDER BY snapshot_date) AS island
               FROM daily_snapshot) WHERE closing_qty <= 0 GROUP BY 1, 2, 3) GROUP BY 1, 2) r
  ON r.store_id = t.store_id AND r.product_id = t.product_id
