SELECT id AS stock_id, store_id, product_id,
       CAST(strftime(CAST(CASE WHEN regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?')
            THEN CAST(TRY_CAST(updated_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) END AS DATE), '%Y%m%d') AS INTEGER) AS date_key,
       quantity AS closing_qty
FROM (SELECT * FROM stock_readings QUALIFY row_number() OVER (PARTITION BY id ORDER BY _ingested_at DESC, _row_pos DESC) = 1)
WHERE quantity < 5
