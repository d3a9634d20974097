-- uses: scored
SELECT model_name, symbol, ts, proba,
       avg(fut_ret) FILTER (fut_ret > 0) OVER past / avg(-fut_ret) FILTER (fut_ret < 0) OVER past AS payoff,
       if(payoff IS NOT NULL, greatest(proba - (1 - proba) / payoff, 0), NULL) AS fraction
FROM scored
WHERE proba >= 0.55
WINDOW past AS (PARTITION BY model_name ORDER BY date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
