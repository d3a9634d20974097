-- uses: minute_returns
SELECT s.symbol, count(*) AS n_minutes,
       if(min(s.ret) < max(s.ret) AND min(m.ret) < max(m.ret), corr(s.ret, m.ret), NULL) AS correlation,
       if(min(m.ret) < max(m.ret), covar_samp(s.ret, m.ret) / var_samp(m.ret), NULL) AS beta
FROM minute_returns s JOIN minute_returns m USING (minute_start)
WHERE m.symbol = 'MKT1' AND s.symbol <> 'MKT1'
GROUP BY s.symbol
HAVING count(*) >= 30
