-- uses: series
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT symbol, ts, close, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS n FROM series WHERE close > 0
),
averaged AS (
    SELECT symbol, ts, n, close AS fast, close AS slow, NULL::DOUBLE AS previous, 0::DOUBLE AS signal
    FROM numbered WHERE n = 1
    UNION ALL
    SELECT b.symbol, b.ts, b.n,
           a.fast + 2 / 13 * (b.close - a.fast) AS new_fast, a.slow + 2 / 27 * (b.close - a.slow) AS new_slow,
           a.fast, a.signal + 2 / 10 * (new_fast - new_slow - a.signal)
    FROM averaged a JOIN numbered b ON b.symbol = a.symbol AND b.n = a.n + 1
)
SELECT symbol, ts, fast AS ema12, slow AS ema26, fast / previous - 1 AS ema_slope, fast - slow AS macd,
       signal AS macd_signal, macd - signal AS macd_hist
FROM averaged
