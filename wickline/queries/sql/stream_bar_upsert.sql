-- uses: series
SELECT symbol, ts, bar_id, open, high, low, close, volume FROM series
