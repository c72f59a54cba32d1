-- uses: latest_catalog, warehouse_stock
SELECT * FROM warehouse_stock
