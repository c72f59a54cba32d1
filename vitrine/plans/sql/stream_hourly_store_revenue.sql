-- uses: first_landed_sales
SELECT store_id, date_trunc('hour', sale_time) AS window_start, date_trunc('hour', sale_time) + INTERVAL 1 HOUR AS window_end,
       count(*) AS sales,
       sum(COALESCE(list_sum([CAST(x.quantity AS DECIMAL(20,0)) * CAST(x.unit_price AS DECIMAL(20,2))
                              FOR x IN items IF x.quantity IS NOT NULL AND x.unit_price IS NOT NULL]), 0)) AS revenue
FROM ({kept:store_id IS NOT NULL:2 HOURS})
GROUP BY 1, 2, 3
