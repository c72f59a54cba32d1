-- uses: transfer_lines
SELECT COALESCE(o.store_id, i.store_id) AS store_id, COALESCE(units_out, 0) AS units_out, COALESCE(units_in, 0) AS units_in,
       COALESCE(units_in, 0) - COALESCE(units_out, 0) AS net_units, COALESCE(transfers_out, 0) AS transfers_out,
       COALESCE(transfers_in, 0) AS transfers_in
FROM (SELECT from_store_id AS store_id, sum(quantity) AS units_out, count(DISTINCT transfer_id) AS transfers_out
      FROM transfer_lines
      WHERE quantity IS NOT NULL AND (status IS NULL OR lower(trim(status)) <> 'cancelled') AND from_store_id IS NOT NULL
      GROUP BY 1) o
FULL OUTER JOIN
     (SELECT to_store_id AS store_id, sum(quantity) AS units_in, count(DISTINCT transfer_id) AS transfers_in
      FROM transfer_lines
      WHERE quantity IS NOT NULL AND (status IS NULL OR lower(trim(status)) <> 'cancelled') AND to_store_id IS NOT NULL
      GROUP BY 1) i
  ON o.store_id = i.store_id
