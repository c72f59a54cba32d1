SELECT id AS transfer_id, CAST(line_no AS INTEGER) AS line_no, from_store_id, to_store_id,
       CAST(strftime(CAST(CASE WHEN regexp_full_match(distribution_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?')
            THEN CAST(TRY_CAST(distribution_date AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) END AS DATE), '%Y%m%d') AS INTEGER) AS date_key,
       CASE WHEN line_no IS NOT NULL THEN items[line_no].product_id END AS product_id,
       CASE WHEN line_no IS NOT NULL THEN items[line_no].quantity END AS quantity, status
FROM (SELECT *, unnest(CASE WHEN len(items) > 0 THEN range(1, len(items) + 1) ELSE [NULL] END) AS line_no FROM relocations)
