-- uses: scored
SELECT model_name, symbol, count(*) AS n_rows, avg(y) AS share_up, avg((long = (y = 1))::INT) AS accuracy,
       count(*) FILTER (long) AS n_signals, avg(y) FILTER (long) AS hit_rate,
       avg(fut_ret) FILTER (long) AS mean_fut_ret, sum(fut_ret) FILTER (long) AS sum_fut_ret,
       (sum(mid_rank * y) - sum(y) * (sum(y) + 1) / 2) / nullif(sum(y) * sum(1 - y), 0) AS roc_auc
FROM (
    SELECT *, proba >= 0.5 AS long, (rank() OVER w + count(*) OVER w) / 2 AS mid_rank
    FROM scored WINDOW w AS (PARTITION BY model_name, symbol ORDER BY proba)
)
GROUP BY model_name, symbol
