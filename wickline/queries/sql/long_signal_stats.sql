-- uses: scored
SELECT model_name, threshold, count(*) FILTER (long) AS n_signals, avg(y) FILTER (long) AS hit_rate,
       avg(fut_ret) FILTER (long) AS mean_fut_ret, sum(fut_ret) FILTER (long) AS sum_fut_ret
FROM (SELECT *, proba >= threshold AS long FROM (SELECT *, unnest([0.5, 0.55]::DOUBLE[]) AS threshold FROM scored))
GROUP BY model_name, threshold
