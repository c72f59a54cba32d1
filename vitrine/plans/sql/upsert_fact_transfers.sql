-- uses: latest_catalog, calendar, transfer_lines
SELECT row_number() OVER (ORDER BY CAST(r._ingested_at AS DATE), t.transfer_id, t.line_no) AS transfer_sk, t.transfer_id,
       CAST(t.line_no AS INTEGER) AS line_no, t.date_key, t.from_store_id, t.to_store_id, t.product_id, t.quantity, t.status,
       r._ingested_at AS loaded_at
FROM transfer_lines t JOIN relocations r ON r.id = t.transfer_id
WHERE t.date_key IN (SELECT date_key FROM calendar) AND t.product_id IN (SELECT id FROM product_catalog)
  AND t.from_store_id IN (SELECT id FROM shops) AND t.to_store_id IN (SELECT id FROM shops)
  AND t.quantity IS NOT NULL AND (t.status IS NULL OR length(t.status) <= 50)
