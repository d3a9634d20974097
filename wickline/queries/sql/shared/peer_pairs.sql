-- uses: minute_returns
WITH placed AS (SELECT * FROM minute_returns JOIN symbol_profiles USING (symbol))
SELECT a.symbol, b.symbol AS peer, count(*) AS n_minutes, corr(a.ret, b.ret) AS correlation
FROM placed a JOIN placed b USING (industry, minute_start)
WHERE a.symbol <> b.symbol
GROUP BY a.symbol, b.symbol
HAVING count(*) >= 100 AND min(a.ret) < max(a.ret) AND min(b.ret) < max(b.ret)
