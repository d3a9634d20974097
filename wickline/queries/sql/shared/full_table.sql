-- uses: feature_table, liquidity
WITH chosen AS (SELECT * FROM feature_table WHERE symbol IN (SELECT symbol FROM liquidity WHERE liquid))
SELECT *, if(ts <= max(ts) OVER () - INTERVAL 24 HOURS, 'train', 'test') AS split
FROM chosen
WHERE COLUMNS(*) IS NOT NULL
