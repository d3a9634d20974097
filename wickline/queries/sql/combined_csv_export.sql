-- uses: series
SELECT symbol, ts, open, high, low, close, volume FROM series
