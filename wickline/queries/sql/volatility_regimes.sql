-- uses: all_hours, fear_levels
SELECT symbol,
       CASE WHEN fear_level < 15 THEN 'calm' WHEN fear_level < 25 THEN 'normal' WHEN fear_level >= 25 THEN 'fearful'
            ELSE 'unknown' END AS regime,
       count(*) AS n_rows, avg(y) AS share_up, avg(fut_ret) AS mean_fut_ret, stddev_samp(fut_ret) AS std_fut_ret
FROM all_hours JOIN fear_levels USING (symbol, ts)
WHERE fut_ret IS NOT NULL AND symbol <> '^FEAR'
GROUP BY ALL
