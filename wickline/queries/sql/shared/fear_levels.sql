-- uses: series
SELECT s.symbol, s.ts, if(q.ts >= s.ts - INTERVAL 30 MINUTES, q.close, NULL) AS fear_level
FROM series s ASOF LEFT JOIN (SELECT * FROM series WHERE symbol = '^FEAR' AND close > 0) q ON s.ts >= q.ts
