-- uses: universe, series
WITH recent AS (
    SELECT symbol, count(*) AS n_bars, count(DISTINCT date) AS n_days, max(ts) AS last_ts
    FROM series
    WHERE ts >= TIMESTAMPTZ '2024-03-08 00:00:00+00' AND ts < TIMESTAMPTZ '2024-03-15 00:00:00+00'
    GROUP BY symbol
)
SELECT coalesce(u.symbol, r.symbol) AS symbol,
       CASE WHEN u.symbol IS NULL THEN 'unlisted' WHEN r.symbol IS NULL THEN 'no_data' ELSE 'covered' END AS status,
       coalesce(n_bars, 0) AS n_bars, coalesce(n_days, 0)::INT AS n_days, last_ts
FROM universe u FULL JOIN recent r ON u.symbol = r.symbol
