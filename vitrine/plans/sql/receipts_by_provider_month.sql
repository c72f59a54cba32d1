-- uses: receipts
SELECT provider_id, CAST(date_trunc('month', entry_day) AS DATE) AS month, count(*) AS receipts, sum(quantity) AS units,
       sum(CASE WHEN quantity IS NOT NULL AND unit_cost IS NOT NULL THEN quantity * CAST(unit_cost AS DECIMAL(10,2)) END) AS cost_total
FROM receipts WHERE entry_day IS NOT NULL GROUP BY 1, 2
