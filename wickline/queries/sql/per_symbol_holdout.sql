-- uses: lag_table
SELECT symbol, ts, y, max(ts) OVER (PARTITION BY symbol) - INTERVAL 24 HOURS AS cutoff,
       if(ts <= cutoff, 'train', 'test') AS split
FROM lag_table
