-- uses: series
SELECT symbol, ts, trade_date, open_at, close_at
FROM series JOIN market_days ON trade_date = ny::DATE
WHERE ts BETWEEN open_at AND close_at
