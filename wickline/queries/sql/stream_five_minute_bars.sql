-- uses: clean_deliveries
SELECT symbol, time_bucket(INTERVAL 5 MINUTES, ts) AS window_start,
       arg_min(open, ts) AS open, max(high) AS high, min(low) AS low, arg_max(close, ts) AS close,
       sum(volume)::BIGINT AS volume, count(*) AS n_bars
FROM (
    SELECT * FROM clean_deliveries
    WHERE open + high + low + close + volume IS NOT NULL AND received_at <= ts + INTERVAL 10 MINUTES
    QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY bar_id DESC) = 1
)
GROUP BY ALL
