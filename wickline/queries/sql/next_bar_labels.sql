-- uses: all_hours
SELECT symbol, ts, fut_ret, y FROM all_hours
