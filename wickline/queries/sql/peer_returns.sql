-- uses: series, minute_returns
WITH placed AS (SELECT * FROM minute_returns JOIN symbol_profiles USING (symbol)),
measured AS (
    SELECT date, a.symbol, b.symbol AS peer, corr(a.ret, b.ret) AS correlation
    FROM placed a JOIN placed b USING (industry, minute_start)
    JOIN (SELECT DISTINCT date FROM series) ON minute_start::DATE < date
    WHERE a.symbol <> b.symbol
    GROUP BY date, a.symbol, b.symbol
    HAVING count(*) >= 100 AND min(a.ret) < max(a.ret) AND min(b.ret) < max(b.ret)
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY date, symbol ORDER BY round(correlation, 9) DESC, peer) AS k FROM measured
),
levels AS (SELECT symbol AS peer, ts, close FROM series WHERE close > 0),
moves AS (
    SELECT s.symbol, s.ts, s.k, s.peer,
           if(a.ts >= s.ts - INTERVAL 30 MINUTES AND b.ts >= s.ts - INTERVAL 35 MINUTES, a.close / b.close - 1, NULL) ret
    FROM (SELECT * FROM series JOIN ranked USING (symbol, date) WHERE k <= 3) s
    ASOF LEFT JOIN levels a ON a.peer = s.peer AND s.ts >= a.ts
    ASOF LEFT JOIN levels b ON b.peer = s.peer AND s.ts - INTERVAL 5 MINUTES >= b.ts
)
SELECT symbol, ts,
       max(peer) FILTER (k = 1) AS peer1, max(ret) FILTER (k = 1) AS peer1_ret5,
       max(peer) FILTER (k = 2) AS peer2, max(ret) FILTER (k = 2) AS peer2_ret5,
       max(peer) FILTER (k = 3) AS peer3, max(ret) FILTER (k = 3) AS peer3_ret5
FROM series LEFT JOIN moves USING (symbol, ts)
GROUP BY symbol, ts
