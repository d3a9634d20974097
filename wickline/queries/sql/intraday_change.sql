-- uses: all_hours
SELECT symbol, ts, date, day_open, intraday_pct FROM all_hours
