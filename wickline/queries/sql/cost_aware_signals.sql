-- uses: scored, spreads
SELECT model_name, symbol, ts, proba,
       proba * avg(fut_ret) FILTER (fut_ret > 0) OVER past
           + (1 - proba) * avg(fut_ret) FILTER (fut_ret < 0) OVER past AS expected_ret,
       spread + 0.0001 AS cost, coalesce(expected_ret > cost, false) AS worthwhile
FROM scored LEFT JOIN spreads USING (symbol)
WHERE proba >= 0.5
WINDOW past AS (PARTITION BY model_name ORDER BY date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
