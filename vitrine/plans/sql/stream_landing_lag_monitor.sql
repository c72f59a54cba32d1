SELECT 'checkouts' AS source, CAST(_ingested_at AS DATE) AS landing_day, count(*) AS rows,
       count(*) FILTER (WHERE _ingested_at > t + INTERVAL 24 HOUR) AS late_rows, count(*) FILTER (WHERE t IS NULL) AS unparsed_rows
FROM (SELECT _ingested_at, CASE WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?')
             THEN CAST(TRY_CAST(sale_date AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) END AS t FROM checkouts)
GROUP BY 1, 2
UNION ALL
SELECT 'stock_readings', CAST(_ingested_at AS DATE), count(*),
       count(*) FILTER (WHERE _ingested_at > t + INTERVAL 24 HOUR), count(*) FILTER (WHERE t IS NULL)
FROM (SELECT _ingested_at, CASE WHEN regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?')
             THEN CAST(TRY_CAST(updated_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) END AS t FROM stock_readings)
GROUP BY 1, 2
