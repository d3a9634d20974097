-- uses: all_hours
SELECT symbol, ts, vol_mean, vol_std, volz AS vol_z FROM all_hours
