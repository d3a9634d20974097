-- uses: all_hours
SELECT symbol, ts,
       ret_lag1 * volz_lag1 AS ret_volz_lag1,
       ret_lag2 * volz_lag2 AS ret_volz_lag2,
       ret_lag3 * volz_lag3 AS ret_volz_lag3,
       ret_lag4 * volz_lag4 AS ret_volz_lag4,
       ret_lag5 * volz_lag5 AS ret_volz_lag5,
       range_lag1 * volz_lag1 AS range_volz_lag1,
       range_lag2 * volz_lag2 AS range_volz_lag2,
       range_lag3 * volz_lag3 AS range_volz_lag3,
       range_lag4 * volz_lag4 AS range_volz_lag4,
       range_lag5 * volz_lag5 AS range_volz_lag5
FROM all_hours
