SELECT 'shops' AS table_name, count(*) AS row_count, count(DISTINCT id) AS distinct_ids,
       (SELECT count(*) FROM (SELECT id FROM shops GROUP BY id HAVING count(*) > 1)) AS repeated_ids,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (_row_pos) FROM shops)) AS exact_repeats FROM shops
UNION ALL
SELECT 'product_catalog', count(*), count(DISTINCT id), (SELECT count(*) FROM (SELECT id FROM product_catalog GROUP BY id HAVING count(*) > 1)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (_row_pos) FROM product_catalog)) FROM product_catalog
UNION ALL
SELECT 'shoppers', count(*), count(DISTINCT id), (SELECT count(*) FROM (SELECT id FROM shoppers GROUP BY id HAVING count(*) > 1)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (_row_pos) FROM shoppers)) FROM shoppers
UNION ALL
SELECT 'checkouts', count(*), count(DISTINCT id), (SELECT count(*) FROM (SELECT id FROM checkouts GROUP BY id HAVING count(*) > 1)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM checkouts)) FROM checkouts
UNION ALL
SELECT 'stock_readings', count(*), count(DISTINCT id), (SELECT count(*) FROM (SELECT id FROM stock_readings GROUP BY id HAVING count(*) > 1)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (_row_pos) FROM stock_readings)) FROM stock_readings
UNION ALL
SELECT 'relocations', count(*), count(DISTINCT id), (SELECT count(*) FROM (SELECT id FROM relocations GROUP BY id HAVING count(*) > 1)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM relocations)) FROM relocations
UNION ALL
SELECT 'goods_receipts', count(*), count(DISTINCT id), (SELECT count(*) FROM (SELECT id FROM goods_receipts GROUP BY id HAVING count(*) > 1)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM goods_receipts)) FROM goods_receipts
