-- uses: first_landed_sales
SELECT client_id, min(sale_time) AS session_start, max(sale_time) + INTERVAL 30 MINUTE AS session_end, count(*) AS sales
FROM (
  SELECT *, sum(CASE WHEN gap IS NULL OR gap >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
              OVER (PARTITION BY client_id ORDER BY sale_time ROWS UNBOUNDED PRECEDING) AS session
  FROM (SELECT *, sale_time - lag(sale_time) OVER (PARTITION BY client_id ORDER BY sale_time) AS gap
        FROM ({kept:client_id IS NOT NULL:7 DAYS}))
)
GROUP BY client_id, session
