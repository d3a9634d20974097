-- uses: scored
SELECT model_name, least(floor(proba * 10), 9)::INT AS bin, count(*) AS n_rows, avg(proba) AS mean_proba,
       avg(y) AS share_up, avg((proba - y) ** 2) AS brier
FROM scored
GROUP BY ALL
