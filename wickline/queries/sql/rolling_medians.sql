-- uses: series
SELECT symbol, ts,
       if(count(close) OVER w >= 10, median(close) OVER w, NULL) AS median_close,
       if(count(volume) OVER w >= 10, median(volume) OVER w, NULL) AS median_volume
FROM series
WINDOW w AS (PARTITION BY symbol ORDER BY ts ROWS 59 PRECEDING)
