-- uses: scored
SELECT symbol, ts, count(*)::INT AS n_models, (count(*) FILTER (proba >= 0.5))::INT AS n_long, avg(proba) AS mean_proba,
       (n_long > n_models / 2)::INT AS majority, (n_long = n_models)::INT AS unanimous
FROM scored
GROUP BY symbol, ts
HAVING count(*) >= 2
