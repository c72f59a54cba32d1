-- uses: latest_catalog
SELECT r.id AS stock_id, r.store_id, r.product_id,
       CAST(strftime(CAST(CASE WHEN regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?')
            THEN CAST(TRY_CAST(updated_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) END AS DATE), '%Y%m%d') AS INTEGER) AS date_key,
       CAST(COALESCE(prev, 0) AS INTEGER) AS opening_qty, quantity AS closing_qty,
       CAST(COALESCE(greatest(quantity - prev, 0), 0) AS INTEGER) AS inflow,
       CAST(COALESCE(greatest(prev - quantity, 0), 0) AS INTEGER) AS outflow,
       CAST(COALESCE(prev, 0) * CAST(c.cost_price AS DECIMAL(10,2)) AS DECIMAL(20,2)) AS opening_value,
       CAST(quantity * CAST(c.cost_price AS DECIMAL(10,2)) AS DECIMAL(20,2)) AS closing_value
FROM (
  SELECT *, lag(quantity) OVER (PARTITION BY store_id, product_id ORDER BY _row_pos, id) AS prev
  FROM (SELECT * FROM stock_readings QUALIFY row_number() OVER (PARTITION BY id ORDER BY _ingested_at DESC, _row_pos DESC) = 1)
) r LEFT JOIN latest_catalog c ON c.id = r.product_id
