-- uses: all_hours
SELECT symbol, ts, hl_range, body, upper_wick, lower_wick FROM all_hours
