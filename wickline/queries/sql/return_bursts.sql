-- uses: all_hours
SELECT symbol, ts, ret AS bar_return, burst3, burst5 FROM all_hours
