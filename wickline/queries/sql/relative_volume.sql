-- uses: all_hours
SELECT symbol, ts, volume, rvol20 FROM all_hours
