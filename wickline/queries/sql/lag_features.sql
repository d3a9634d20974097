-- uses: all_hours
SELECT symbol, ts, COLUMNS('_lag[1-5]$') FROM all_hours
