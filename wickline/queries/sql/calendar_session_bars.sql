-- uses: session_bars
SELECT symbol, ts, trade_date,
       ((epoch_us(ts) - epoch_us(open_at)) // 60000000)::INT AS minutes_since_open,
       ((epoch_us(close_at) - epoch_us(ts)) // 60000000)::INT AS minutes_to_close,
       ts >= close_at - INTERVAL 15 MINUTES AS closing_soon
FROM session_bars
