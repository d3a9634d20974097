-- uses: session_bars
SELECT symbol, trade_date, lag(ts) OVER (PARTITION BY symbol, trade_date ORDER BY ts) AS gap_start, ts AS gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM session_bars
QUALIFY gap_seconds > 300
