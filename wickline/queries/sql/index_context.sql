-- uses: series, fear_levels
WITH fund AS (SELECT ts, close FROM series WHERE symbol = 'MKT1' AND close > 0)
SELECT s.symbol, s.ts, if(a.ts >= s.ts - INTERVAL 30 MINUTES, a.close, NULL) AS index_close,
       index_close / if(b.ts >= s.ts - INTERVAL 35 MINUTES, b.close, NULL) - 1 AS index_ret5, fear_level
FROM fear_levels s
ASOF LEFT JOIN fund a ON s.ts >= a.ts
ASOF LEFT JOIN fund b ON s.ts - INTERVAL 5 MINUTES >= b.ts
