-- uses: warehouse_stores
SELECT * FROM warehouse_stores
