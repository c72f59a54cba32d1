-- uses: transfer_lines
SELECT lower(trim(status)) AS status_norm, count(DISTINCT transfer_id) AS transfers, count(line_no) AS items,
       COALESCE(sum(quantity), 0) AS units
FROM transfer_lines GROUP BY 1
