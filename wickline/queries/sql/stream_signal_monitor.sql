WITH used AS (
    SELECT *, proba >= 0.55 AS long, fut_ret > 0 AS rose, unnest([0, 15, 30, 45]) AS back
    FROM (SELECT DISTINCT * FROM predictions WHERE proba BETWEEN 0 AND 1 AND NOT isnan(proba) AND isfinite(fut_ret))
)
SELECT model_name, time_bucket(INTERVAL 15 MINUTES, ts) - to_minutes(back) AS window_start, count(*) AS n_rows,
       avg((long = rose)::INT) AS accuracy, count(*) FILTER (long) AS n_signals,
       avg(rose::INT) FILTER (long) AS hit_rate, sum(fut_ret) FILTER (long) AS sum_fut_ret
FROM used
GROUP BY ALL
