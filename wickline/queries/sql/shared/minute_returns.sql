-- uses: series
WITH closes AS (
    SELECT symbol, time_bucket(INTERVAL 1 MINUTE, ts) AS minute_start, arg_max(close, ts) AS close
    FROM series WHERE series.close > 0 GROUP BY ALL
)
SELECT this.symbol, this.minute_start, this.close / previous.close - 1 AS ret
FROM closes this
JOIN closes previous ON previous.symbol = this.symbol AND previous.minute_start = this.minute_start - INTERVAL 1 MINUTE
