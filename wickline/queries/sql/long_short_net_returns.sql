-- uses: scored, spreads
SELECT model_name, symbol, count(*) FILTER (proba > 0.55) AS n_long, count(*) FILTER (proba < 0.45) AS n_short,
       sum(CASE WHEN proba > 0.55 THEN fut_ret WHEN proba < 0.45 THEN -fut_ret ELSE 0 END) AS gross_ret,
       spread, gross_ret - (n_long + n_short) * (spread + 0.0001) AS net_ret
FROM scored LEFT JOIN spreads USING (symbol)
GROUP BY model_name, symbol, spread
