-- uses: series, accepted_live
-- Every per-bar value, for each of the three sets of bars that windows are taken over.
WITH scoped AS (
    SELECT 'all_hours' AS scope, * FROM series
    UNION ALL SELECT 'regular_hours', * FROM series WHERE regular
    UNION ALL SELECT 'live', * FROM accepted_live
),
framed AS (
    SELECT *,
           last_value(close IGNORE NULLS) OVER w AS filled,
           list(volume) FILTER (volume IS NOT NULL) OVER (w ROWS 59 PRECEDING) AS last60,
           if(count(volume) OVER (w ROWS 19 PRECEDING) = 20, avg(volume) OVER (w ROWS 19 PRECEDING), NULL) AS mean20,
           arg_min(open, ts) OVER (PARTITION BY scope, symbol, date) AS day_open
    FROM scoped
    WINDOW w AS (PARTITION BY scope, symbol ORDER BY ts)
),
based AS (
    SELECT * EXCLUDE (last60),
           filled / nullif(lag(filled) OVER w, 0) - 1 AS ret,
           filled / nullif(lag(filled, 3) OVER w, 0) - 1 AS burst3,
           filled / nullif(lag(filled, 5) OVER w, 0) - 1 AS burst5,
           (high - low) / nullif(close, 0) AS hl_range,
           volume::DOUBLE AS vol,
           if(len(last60) >= 10, list_avg(last60), NULL) AS vol_mean,
           if(len(last60) >= 10, list_stddev_samp(last60), NULL) AS vol_std,
           lead(close) OVER w / nullif(close, 0) - 1 AS fut_ret,
           lead(ts) OVER w AS next_ts
    FROM framed
    WINDOW w AS (PARTITION BY scope, symbol ORDER BY ts)
)
SELECT *,
       close / nullif(day_open, 0) - 1 AS intraday_pct,
       (close - open) / nullif(open, 0) AS body,
       (high - if(close > open, close, open)) / nullif(close, 0) AS upper_wick,
       (if(close < open, close, open) - low) / nullif(close, 0) AS lower_wick,
       volume / nullif(mean20, 0) AS rvol20,
       if(fut_ret > 0, 1, 0) AS y,
       lag(ret, 1) OVER w AS ret_lag1, lag(hl_range, 1) OVER w AS range_lag1,
       lag(vol, 1) OVER w AS vol_lag1, lag(volz, 1) OVER w AS volz_lag1,
       lag(ret, 2) OVER w AS ret_lag2, lag(hl_range, 2) OVER w AS range_lag2,
       lag(vol, 2) OVER w AS vol_lag2, lag(volz, 2) OVER w AS volz_lag2,
       lag(ret, 3) OVER w AS ret_lag3, lag(hl_range, 3) OVER w AS range_lag3,
       lag(vol, 3) OVER w AS vol_lag3, lag(volz, 3) OVER w AS volz_lag3,
       lag(ret, 4) OVER w AS ret_lag4, lag(hl_range, 4) OVER w AS range_lag4,
       lag(vol, 4) OVER w AS vol_lag4, lag(volz, 4) OVER w AS volz_lag4,
       lag(ret, 5) OVER w AS ret_lag5, lag(hl_range, 5) OVER w AS range_lag5,
       lag(vol, 5) OVER w AS vol_lag5, lag(volz, 5) OVER w AS volz_lag5
FROM (SELECT *, (volume - vol_mean) / nullif(vol_std, 0) AS volz FROM based)
WINDOW w AS (PARTITION BY scope, symbol ORDER BY ts)
