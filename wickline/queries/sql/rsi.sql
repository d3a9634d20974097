-- uses: series
WITH RECURSIVE moves AS MATERIALIZED (
    SELECT symbol, ts, row_number() OVER w AS n,
           greatest(close - lag(close) OVER w, 0) AS gain, greatest(lag(close) OVER w - close, 0) AS loss
    FROM series WHERE close > 0
    WINDOW w AS (PARTITION BY symbol ORDER BY ts)
),
averaged AS (
    SELECT symbol, max(n) AS n, avg(gain) AS up, avg(loss) AS down
    FROM moves WHERE moves.n BETWEEN 2 AND 15 GROUP BY symbol HAVING count(*) = 14
    UNION ALL
    SELECT m.symbol, m.n, (13 * up + gain) / 14, (13 * down + loss) / 14
    FROM averaged a JOIN moves m ON m.symbol = a.symbol AND m.n = a.n + 1
)
SELECT symbol, ts, 100 * up / nullif(up + down, 0) AS rsi14 FROM moves LEFT JOIN averaged USING (symbol, n)
