-- uses: scored
WITH earnings AS (SELECT model_name, ts, date, if(proba >= 0.55, fut_ret, 0) AS earned FROM scored),
days AS (SELECT model_name, sum(earned) AS ret FROM earnings GROUP BY model_name, date),
curve AS (SELECT model_name, ts, sum(earned) OVER (PARTITION BY model_name ORDER BY ts) AS equity FROM earnings),
falls AS (
    SELECT model_name, greatest(max(equity) OVER (PARTITION BY model_name ORDER BY ts), 0) - equity AS fall FROM curve
)
SELECT model_name, count(*)::INT AS n_days, sum(ret) AS total_ret,
       if(n_days > 1, sqrt(252) * avg(ret) / nullif(stddev_samp(ret), 0), NULL) AS sharpe,
       if(n_days > 1, sqrt(252) * avg(ret) / nullif(sqrt(avg(least(ret, 0) ** 2)), 0), NULL) AS sortino,
       (SELECT max(fall) FROM falls WHERE falls.model_name = days.model_name) AS max_drawdown
FROM days
GROUP BY model_name
