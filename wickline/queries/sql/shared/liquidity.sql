-- uses: series
SELECT symbol, count(*) AS n_bars, median(volume) AS median_volume, median(close) AS median_close,
       coalesce(median_volume >= 50000 AND median_close >= 2, false) AS liquid
FROM series
GROUP BY symbol
