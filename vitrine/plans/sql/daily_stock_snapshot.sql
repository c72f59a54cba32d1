-- uses: latest_catalog, daily_snapshot
SELECT * FROM daily_snapshot
