-- uses: lag_table
WITH long AS (UNPIVOT lag_table ON COLUMNS('_lag[1-5]$') INTO NAME feature VALUE amount),
moments AS (
    SELECT feature, avg(amount) AS mean, stddev_pop(amount) AS deviation FROM long WHERE split = 'train' GROUP BY ALL
),
scaled AS (
    SELECT symbol, ts, split, y, feature, coalesce((amount - mean) / nullif(deviation, 0), 0) AS amount
    FROM long JOIN moments USING (feature)
)
SELECT * EXCLUDE (y), y
FROM scaled PIVOT (max(amount) FOR feature IN (
       ret_lag1, ret_lag2, ret_lag3, ret_lag4, ret_lag5,
       range_lag1, range_lag2, range_lag3, range_lag4, range_lag5,
       vol_lag1, vol_lag2, vol_lag3, vol_lag4, vol_lag5,
       volz_lag1, volz_lag2, volz_lag3, volz_lag4, volz_lag5
))
