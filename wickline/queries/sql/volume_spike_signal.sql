-- uses: all_hours
SELECT symbol, count(*) AS n_rows, avg(y) AS base_rate,
       count(*) FILTER (long) AS n_signals, avg(y) FILTER (long) AS hit_rate,
       avg(fut_ret) FILTER (long) AS mean_fut_ret, sum(fut_ret) FILTER (long) AS sum_fut_ret
FROM (SELECT *, volz >= 1 AS long FROM all_hours WHERE volz IS NOT NULL AND fut_ret IS NOT NULL)
GROUP BY symbol
