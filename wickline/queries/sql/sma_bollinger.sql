-- uses: series
SELECT symbol, ts,
       if(len(closes) >= 5, list_avg(closes[-5:]), NULL) AS sma5, close / sma5 - 1 AS momentum5,
       if(len(closes) = 20, list_avg(closes), NULL) AS sma20,
       sma20 + 2 * list_stddev_pop(closes) AS band_upper, sma20 - 2 * list_stddev_pop(closes) AS band_lower
FROM (
    SELECT *, list(close) OVER (PARTITION BY symbol ORDER BY ts ROWS 19 PRECEDING) AS closes FROM series WHERE close > 0
)
