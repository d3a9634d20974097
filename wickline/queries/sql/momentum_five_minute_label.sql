-- uses: series
WITH kept AS (SELECT symbol, ts, close FROM series WHERE close > 0),
asked AS (SELECT *, ts + to_minutes(shift) AS moment FROM (SELECT *, unnest([-5, -10, -30, 5]) AS shift FROM kept)),
found AS (
    SELECT a.*, if(k.ts > moment - INTERVAL 5 MINUTES, k.close, NULL) AS price
    FROM asked a ASOF LEFT JOIN kept k ON k.symbol = a.symbol AND a.moment >= k.ts
)
SELECT symbol, ts,
       close / max(price) FILTER (shift = -5) - 1 AS mom5,
       close / max(price) FILTER (shift = -10) - 1 AS mom10,
       close / max(price) FILTER (shift = -30) - 1 AS mom30,
       max(price) FILTER (shift = 5) / close - 1 AS fut_ret5, (fut_ret5 > 0)::INT AS y5
FROM found
GROUP BY symbol, ts, close
