-- uses: current_sales
SELECT store_id, count(*) AS delivered, count(*) FILTER (WHERE delay <= 0) AS on_time,
       count(*) FILTER (WHERE delay <= 0) * 100.0 / count(*) AS on_time_percent, avg(delay) AS avg_delay_days,
       CAST(max(delay) AS INTEGER) AS max_delay_days
FROM (SELECT store_id, datediff('day', CAST((CASE WHEN regexp_full_match(predicted_delivery, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?') THEN CAST(TRY_CAST(predicted_delivery AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) END) AS DATE), CAST((CASE WHEN regexp_full_match(delivered_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?') THEN CAST(TRY_CAST(delivered_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) END) AS DATE)) AS delay
      FROM current_sales WHERE lower(trim(status)) = 'completed')
WHERE delay IS NOT NULL
GROUP BY 1
