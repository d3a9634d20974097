-- uses: scored
SELECT model_name, date, (row_number() OVER (PARTITION BY model_name ORDER BY date) - 1)::INT AS fold,
       count(*) AS n_rows, avg(((proba >= 0.55) = (y = 1))::INT) AS hit_rate,
       avg(hit_rate) OVER (PARTITION BY model_name) AS mean_hit_rate
FROM scored
GROUP BY model_name, date
