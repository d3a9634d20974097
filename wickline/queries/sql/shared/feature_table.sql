-- uses: all_hours
SELECT symbol, ts, open, high, low, close, volume, date, day_open, intraday_pct,
       ret_lag1, range_lag1, vol_lag1, volz_lag1,
       ret_lag2, range_lag2, vol_lag2, volz_lag2,
       ret_lag3, range_lag3, vol_lag3, volz_lag3,
       ret_lag4, range_lag4, vol_lag4, volz_lag4,
       ret_lag5, range_lag5, vol_lag5, volz_lag5,
       body, upper_wick, lower_wick, burst3, burst5, rvol20, fut_ret, y
FROM all_hours
