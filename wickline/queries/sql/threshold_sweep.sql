-- uses: scored
SELECT model_name, threshold_pct, count(*) FILTER (long) AS n_signals, n_signals / count(*) AS coverage,
       avg(y) FILTER (long) AS hit_rate,
       avg(fut_ret - 0.0001) FILTER (long) AS mean_net_ret, sum(fut_ret - 0.0001) FILTER (long) AS sum_net_ret
FROM (
    SELECT *, proba >= threshold_pct / 100 AS long
    FROM (SELECT *, unnest(range(50, 81))::INT AS threshold_pct FROM scored)
)
GROUP BY model_name, threshold_pct
