-- uses: mentions, clean_deliveries
WITH used AS (
    SELECT * FROM clean_deliveries
    WHERE received_at <= ts + INTERVAL 10 MINUTES AND close > 0
    QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY bar_id) = 1
)
SELECT headline_id, m.symbol, count(ts) AS n_bars, coalesce(sum(b.volume), 0)::BIGINT AS volume,
       arg_max(close, ts) / arg_min(close, ts) - 1 AS reaction
FROM mentions m
LEFT JOIN used b ON b.symbol = m.symbol AND ts >= published_at AND ts < published_at + INTERVAL 15 MINUTES
WHERE m.received_at <= published_at + INTERVAL 10 MINUTES
GROUP BY headline_id, m.symbol
