-- uses: latest_catalog, current_sales, current_sale_lines, transfer_lines
SELECT fact_name, key_column, count(*) FILTER (WHERE k IS NOT NULL AND NOT found) AS orphan_rows,
       count(DISTINCT CASE WHEN k IS NOT NULL AND NOT found THEN k END) AS orphan_values,
       count(*) FILTER (WHERE k IS NULL) AS null_rows
FROM (
  SELECT 'fact_sales' AS fact_name, 'store_id' AS key_column, store_id AS k, store_id IN (SELECT id FROM shops) AS found FROM current_sale_lines
  UNION ALL SELECT 'fact_sales', 'customer_id', customer_id, customer_id IN (SELECT id FROM shoppers) FROM current_sale_lines
  UNION ALL SELECT 'fact_sales', 'product_id', product_id, product_id IN (SELECT id FROM product_catalog) FROM current_sale_lines
  UNION ALL SELECT 'fact_stock', 'store_id', store_id, store_id IN (SELECT id FROM shops)
    FROM (SELECT * FROM stock_readings QUALIFY row_number() OVER (PARTITION BY id ORDER BY _ingested_at DESC, _row_pos DESC) = 1)
  UNION ALL SELECT 'fact_stock', 'product_id', product_id, product_id IN (SELECT id FROM product_catalog)
    FROM (SELECT * FROM stock_readings QUALIFY row_number() OVER (PARTITION BY id ORDER BY _ingested_at DESC, _row_pos DESC) = 1)
  UNION ALL SELECT 'fact_transfers', 'from_store_id', from_store_id, from_store_id IN (SELECT id FROM shops) FROM transfer_lines
  UNION ALL SELECT 'fact_transfers', 'to_store_id', to_store_id, to_store_id IN (SELECT id FROM shops) FROM transfer_lines
  UNION ALL SELECT 'fact_transfers', 'product_id', product_id, product_id IN (SELECT id FROM product_catalog) FROM transfer_lines
)
GROUP BY 1, 2
